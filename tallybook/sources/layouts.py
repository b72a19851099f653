"""Layouts of the bookkeeper's CSV files: Czech header names and field types."""

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    greatest,
    lit,
    size,
    struct,
    when,
)

from tallybook.functions import csv
from tallybook.functions.dates import strict_date, strict_time
from tallybook.functions.notation import (
    plain_amount,
    plain_date,
    plain_number,
    plain_time,
)
from tallybook.functions.text import is_full_match
from tallybook.schemas import AMOUNT_TYPE


def _parse_number(text: Column) -> Column:
    return when(is_full_match(text, "[0-9]{1,18}"), text.try_cast("long"))


def _parse_amount(text: Column) -> Column:
    return when(
        is_full_match(text, r"-?[0-9]{1,16}(\.[0-9]{1,2})?"), text.try_cast(AMOUNT_TYPE)
    )


def _parse_rate(text: Column) -> Column:
    return when(is_full_match(text, "-?[0-9]{1,9}"), text.try_cast("long"))


class CsvColumn(NamedTuple):
    """Definition of one column in a CSV layout.

    `parse` converts the field's text to a typed value, or to null if it is malformed.
    `tidy` normalizes values in spreadsheet exports and rejected records to the format that `parse` expects.
    """

    header: str
    name: str
    parse: Callable[[Column], Column] = lambda text: text
    tidy: Callable[[Column], Column] = lambda text: text
    required: bool = False


# Column definitions for each file kind.
LAYOUTS = {
    "invoices": (
        CsvColumn("číslo", "invoice_no", _parse_number, plain_number),
        CsvColumn("vystavení", "issued_on", strict_date, plain_date),
        CsvColumn("splatnost", "due_on", strict_date, plain_date),
        CsvColumn("odběratel", "client_key"),
        CsvColumn("popis", "description"),
        CsvColumn("částka", "amount", _parse_amount, plain_amount),
    ),
    "clients": (
        CsvColumn("odběratel", "client_key"),
        CsvColumn("název", "client_name"),
        CsvColumn("ič", "company_id"),
        CsvColumn("dič", "vat_id"),
        CsvColumn("sídlo", "address"),
    ),
    "history": (
        CsvColumn("odběratel", "client_key"),
        CsvColumn("začátek", "started_on", strict_date, plain_date),
    ),
    "time": (
        CsvColumn("záznam", "entry_id", _parse_number, plain_number, required=True),
        CsvColumn("odběratel", "client_key"),
        CsvColumn("zahájení", "started_at", strict_time, plain_time),
        CsvColumn("hms", "duration"),
        CsvColumn("sazba", "hourly_rate", _parse_rate, plain_amount),
    ),
}

KNOWN_HEADERS = list(
    dict.fromkeys(column.header for layout in LAYOUTS.values() for column in layout)
)


def detect_separator(header: Column) -> Column:
    """Return the separator that splits the header into the most known column names, preferring a comma on ties."""

    def score_separator(index: int, separator: Column) -> Column:
        known_names = array_intersect(
            csv.parse_header_names(csv.swap_separator_with_comma(header, separator)),
            lit(KNOWN_HEADERS),
        )
        return struct(
            size(known_names).alias("names"),
            lit(-index).alias("rank"),
            separator.alias("separator"),
        )

    return greatest(
        *(score_separator(index, lit(sep)) for index, sep in enumerate(csv.SEPARATORS))
    )["separator"]


def detect_file_kind(header_names: Column) -> Column:
    """Return the file kind with the most matching headers, or null on a tie. Headers shared by kinds are ignored."""
    header_counts = Counter(
        column.header for layout in LAYOUTS.values() for column in layout
    )
    scores = {
        kind: size(
            array_intersect(
                header_names,
                lit([c.header for c in layout if header_counts[c.header] == 1]),
            )
        )
        for kind, layout in LAYOUTS.items()
    }
    best_other_scores = {
        kind: greatest(*(scores[other] for other in scores if other != kind))
        for kind in scores
    }
    return coalesce(
        *(when(scores[kind] > best_other_scores[kind], kind) for kind in scores)
    )
