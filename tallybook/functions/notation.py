"""Normalise manually entered and spreadsheet-exported values to canonical formats.

Only unambiguous formats are converted. Ambiguous values such as `3/4/2024` and `1.250` are left unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, translate, when

from tallybook.functions.text import strip

_BLANK = "[ \N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}]"


def plain_number(text: Column) -> Column:
    """Normalise numbers such as `FA-17`, `č. 17` and a spreadsheet's `17.0` to `17`."""
    return _replace_full_match(strip(text), r"(?:FA-?|č\. ?)?([0-9]+)(?:\.0)?", "$1")


def plain_date(text: Column) -> Column:
    """Normalise dates such as `7. 5. 2024`, `2024-5-7` and a spreadsheet's `2024-05-07 00:00:00` to `2024-05-07`."""
    return _replace_full_match(plain_time(text), "(.{10}) 00:00:00", "$1")


def plain_time(text: Column) -> Column:
    """Normalise timestamps such as `7.5.2024 9:30` and `2024-05-07T09:30:00` to `2024-05-07 09:30:00`."""
    year_first = _replace_full_match(
        strip(text), r"([0-9]{1,2})\. ?([0-9]{1,2})\. ?([0-9]{4})(.*)", "$3-$2-$1$4"
    )
    padded = regexp_replace(year_first, r"(?<=[-T ])[0-9](?![0-9])", "0$0")
    return _replace_full_match(
        _replace_full_match(padded, "(.{10})T(.*)", "$1 $2"),
        ".{10} [0-9]{2}:[0-9]{2}",
        "$0:00",
    )


def plain_amount(text: Column) -> Column:
    """Normalise amounts, e.g. `1 250,50` to `1250.50` and `1 250,- Kč` to `1250`."""
    pattern = rf"-?(?:[0-9]{{1,3}}(?:{_BLANK}[0-9]{{3}})++|[0-9]+)(?:[.,][0-9]{{1,2}})?"
    amount = regexp_extract(
        strip(translate(text, "−", "-")), rf"\A({pattern})(?:,-)?(?:{_BLANK}?Kč)?\z", 1
    )
    return when(amount == "", strip(text)).otherwise(
        translate(regexp_replace(amount, _BLANK, ""), ",", ".")
    )


def _replace_full_match(text: Column, pattern: str, replacement: str) -> Column:
    return regexp_replace(text, rf"\A{pattern}\z", replacement)
