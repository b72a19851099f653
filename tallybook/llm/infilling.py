"""Fill-in-the-middle (FIM; Bavarian et al., 2022): move a text's middle span to the end, using sentinel tokens.

Split points and formats are sampled from the seed and `doc_id` alone, so task retries are deterministic.
No shuffle is needed, and each Arrow batch is transformed by `pyarrow.compute` kernels without a per-row loop.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm.batches import lengths_to_offsets, map_text_batches
from tallybook.llm.columns import text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"

# RE2 patterns that define a unit. Texts are only split at unit boundaries.
WORD_OR_SYMBOL_PATTERN = "[A-Za-z]+|[^A-Za-z]"
LINE_PATTERN = r"[^\n]*\n|[^\n]+"

# This byte never occurs in valid UTF-8, so it is a safe unit delimiter.
_UNIT_DELIMITER = b"\xff"

_RANDOM_COLUMNS = ("first_cut", "second_cut", "chance", "order")
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "text": pa.string(),
    }
)


class SentinelTokens(NamedTuple):
    """The tokens that precede each segment. Each is a name in angle brackets, so they cannot overlap in a text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def fill_in_middle(
    docs: DataFrame,
    rate_percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    unit_pattern: str = WORD_OR_SYMBOL_PATTERN,
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Apply FIM, returning `doc_id`, the `units` count, `form`, `prefix_chars`, `middle_chars` and the new `text`.

    About `rate_percent` of the texts are split at two unit boundaries. Of those, `spm_percent` are written as
    suffix, prefix, middle (`spm`), and the others as prefix, suffix, middle (`psm`). The rest stay `plain`, with
    null segment lengths. Text not matched by the pattern joins the next unit, or the suffix if there is none.

    Null text is treated as empty. Empty texts and texts containing a sentinel token always stay plain. If the split
    points coincide, the middle is empty. Long texts get no special handling. Duplicate rows produce identical output,
    and a null `doc_id` is hashed as an empty string. Other columns are ignored, and empty input produces empty output.
    """
    if len(set(markers)) < len(markers) or not all(
        re.fullmatch("<[^<>]+>", marker) for marker in markers
    ):
        raise ValueError("The markers must be three different names in angle brackets.")
    if pc.match_substring_regex("", unit_pattern).as_py():
        raise ValueError("A unit must not be empty.")

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _apply_fim_to_batch(
                batch,
                _choose_fim_formats(batch, rate_percent, spm_percent, markers),
                unit_pattern,
                markers,
            )

    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    random_cols = {
        name: conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        for i, name in enumerate(_RANDOM_COLUMNS)
    }
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).withColumns(random_cols)
    return map_text_batches(texts, transform, from_arrow_schema(_RESULT_SCHEMA))


def restore_text(
    text: Column, fim_format: Column, markers: SentinelTokens = SentinelTokens()
) -> Column:
    """Invert `fill_in_middle` to recover the original text. Return null if `text` or `fim_format` is null."""

    def extract_between(source: Column, start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(source, start_token, -1), end_token, 1)

    context = substring_index(text, markers.middle, 1)
    middle = substring_index(text, markers.middle, -1)
    prefix = extract_between(context, markers.prefix, markers.suffix)
    suffix = extract_between(context, markers.suffix, markers.prefix)
    return when(fim_format == PLAIN, text).when(
        fim_format.isin(PSM, SPM), concat(prefix, middle, suffix)
    )


def _choose_fim_formats(
    batch: pa.RecordBatch, rate_percent: int, spm_percent: int, markers: SentinelTokens
) -> pa.Array:
    texts = batch["text"]
    fim_draws = batch["chance"].to_numpy()
    spm_draws = batch["order"].to_numpy()
    is_ineligible = reduce(
        pc.or_,
        (pc.match_substring(texts, marker) for marker in markers),
        pc.equal(texts, ""),
    )
    is_plain = pc.or_(is_ineligible, fim_draws % 100 >= rate_percent)
    return pc.if_else(
        is_plain, PLAIN, pc.if_else(spm_draws % 100 < spm_percent, SPM, PSM)
    )


def _apply_fim_to_batch(
    batch: pa.RecordBatch, formats: pa.Array, unit_pattern: str, markers: SentinelTokens
) -> pa.RecordBatch:
    units = _split_units(batch["text"], unit_pattern)
    num_boundaries = pc.list_value_length(units).to_numpy()
    split_points = (
        batch["first_cut"].to_numpy() % num_boundaries,
        batch["second_cut"].to_numpy() % num_boundaries,
    )
    prefix, middle, suffix = _pieces(
        units, pc.min_element_wise(*split_points), pc.max_element_wise(*split_points)
    )

    marked_prefix = _concat_strings(markers.prefix, prefix)
    marked_suffix = _concat_strings(markers.suffix, suffix)
    context = pc.if_else(
        pc.equal(formats, SPM),
        _concat_strings(marked_suffix, marked_prefix),
        _concat_strings(marked_prefix, marked_suffix),
    )
    is_plain = pc.equal(formats, PLAIN)
    lengths = (
        pc.if_else(is_plain, None, pc.utf8_length(segment))
        for segment in (prefix, middle)
    )
    output = pc.if_else(
        is_plain, batch["text"], _concat_strings(context, markers.middle, middle)
    )
    return pa.record_batch(
        [batch["doc_id"], num_boundaries - 1, formats, *lengths, output],
        _RESULT_SCHEMA.names,
    ).cast(_RESULT_SCHEMA)


def _split_units(texts: pa.Array, unit_pattern: str) -> pa.Array:
    """Split each text into a list of units as bytes, ending with the possibly empty remainder after the last unit."""
    delimited = pc.replace_substring_regex(
        texts, unit_pattern, rb"\0" + _UNIT_DELIMITER
    )
    return pc.split_pattern(delimited.cast(pa.binary()), _UNIT_DELIMITER)


def _pieces(
    units: pa.Array, prefix_ends: pa.Array, middle_ends: pa.Array
) -> Iterator[pa.Array]:
    """Yield the prefix, middle and suffix arrays. A unit's segment ID is the number of split points before it."""
    flat_units = pc.list_flatten(units)
    parent_indices = pc.list_parent_indices(units)
    positions = pc.subtract(
        np.arange(len(flat_units)), units.offsets.take(parent_indices)
    )
    after_split = (
        pc.greater_equal(positions, ends.take(parent_indices)).cast(pa.int8())
        for ends in (prefix_ends, middle_ends)
    )
    segment_ids = pc.add(*after_split)
    for segment_id in range(3):
        in_segment = pc.equal(segment_ids, pa.scalar(segment_id, pa.int8()))
        counts = np.bincount(parent_indices.filter(in_segment), minlength=len(units))
        segment_units = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), flat_units.filter(in_segment)
        )
        yield pc.binary_join(segment_units, b"").cast(pa.string())


def _concat_strings(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")
