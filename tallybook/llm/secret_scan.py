"""Detect credentials in text using known regex patterns and the entropy of random-looking strings.

The scan is a single column expression, so it requires no shuffle.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    exists,
    flatten,
    least,
    length,
    lit,
    log,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallybook.llm.columns import let, running_sums, text_or_empty
from tallybook.operators.relational import with_computed


class SecretPattern(NamedTuple):
    """Regex rule: a match of `pattern` is a secret if its capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


class CharacterClass(NamedTuple):
    """Entropy rule: a candidate made of `characters` is a secret if any window reaches `min_bits` per character."""

    name: str
    characters: str
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretPattern("hex", "[0-9a-f]{16,}", min_length=16),
)

ENTROPY_WINDOW_SIZE = 20

# Minimum length for the entropy check. Matches the shortest pattern that needs no preceding keyword.
MIN_CANDIDATE_LENGTH = 16

# The narrowest matching class applies. Each threshold is about two standard deviations below a random window's entropy.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9a-fA-F", 3.0),
    CharacterClass("upper", "0-9A-Z", 3.4),
    CharacterClass("lower", "0-9a-z", 3.5),
    CharacterClass("base64", "0-9A-Za-z+/_-", 3.7),
)

# Known false positives: UUIDs, names and paths made of words and numbers, integrity hashes, placeholders and alphabets.
ALLOW_LIST = (
    "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|v?[0-9]++(?![A-Za-z])|[+/_-])++",
    "sha(?:1|256|384|512)-.*",
    "(?i:.*(?:example|placeholder|xxxxxx|abcdefgh|01234567).*)",
)

_WINDOWS_PER_CHUNK = 256
_ALPHABET = string.digits + string.ascii_letters + "+/_-"
_SYMBOL = "[0-9A-Za-z+/_-]"
# Matches a maximal run of alphabet characters that meets the minimum length and is not just one long word.
_CANDIDATE = f"(?<!{_SYMBOL})(?={_SYMBOL}{{{MIN_CANDIDATE_LENGTH}}})(?![A-Z]?[a-z]++(?!{_SYMBOL})){_SYMBOL}++"


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of detected secrets as `(kind, start, end)` structs.

    Offsets are zero-based code point positions with an exclusive end. Each pattern yields the full spans of its
    leftmost non-overlapping matches. The entropy check adds spans of kind `entropy_<class>`, unless an `allow_list`
    regex matches the whole candidate; the allow list never suppresses a pattern match. Spans of different kinds
    may overlap. They are sorted by start, with ties in the order of `patterns` and entropy spans last.

    The entropy check applies to strings of at least `MIN_CANDIDATE_LENGTH` characters. A string shorter than
    `ENTROPY_WINDOW_SIZE` is a single window, and its threshold is scaled to the maximum entropy for its length.

    Null or empty text has no spans, and long text is not truncated. Rows are processed independently, so duplicate
    rows and null `doc_id` values are preserved. Other columns are ignored, and empty input gives empty output.
    """
    text = col("text")
    span_arrays = [
        *(_find_pattern_spans(text, rule) for rule in patterns),
        _find_entropy_spans(text, classes, allow_list),
    ]

    def add_sort_keys(spans: Column, rank: Column) -> Column:
        return transform(
            spans, lambda span: struct(span["start"], rank, span.alias("span"))
        )

    spans = sort_array(flatten(transform(array(*span_arrays), add_sort_keys)))["span"]
    return with_computed(
        docs.select("doc_id", text_or_empty().alias("text")), spans=spans
    ).drop("text")


def peak_entropy(candidate: Column) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over sliding windows of `ENTROPY_WINDOW_SIZE`.

    A shorter candidate is treated as a single window; below `MIN_CANDIDATE_LENGTH` characters the result is null.

    A window's entropy is log2(width) - load / width, where `load` is the sum of c * log2(c) over its character
    counts. Advancing the window by one changes only two counts, so the sum is updated incrementally.
    """
    entropy_terms = [
        count * math.log2(max(count, 1)) for count in range(ENTROPY_WINDOW_SIZE + 1)
    ]
    term_deltas = lit(
        [next_term - term for term, next_term in zip(entropy_terms, entropy_terms[1:])]
    )

    def compute_max_entropy(symbols: Column) -> Column:
        width = least(size(symbols), lit(ENTROPY_WINDOW_SIZE))

        def slide_window(state: Column, position: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[position]
            outgoing = when(
                position >= ENTROPY_WINDOW_SIZE, symbols[position - ENTROPY_WINDOW_SIZE]
            )
            delta = term_deltas[counts[incoming]] - when(
                position >= ENTROPY_WINDOW_SIZE, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            term_sum = state["load"] + when(
                incoming.eqNullSafe(outgoing), 0.0
            ).otherwise(delta)
            updated_counts = transform(
                counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - symbol.eqNullSafe(outgoing).cast("int"),
            )
            min_term_sum = when(
                position >= width - 1, least(state["lightest"], term_sum)
            )
            return struct(
                updated_counts.alias("counts"),
                term_sum.alias("load"),
                min_term_sum.alias("lightest"),
            )

        initial_state = struct(
            array_repeat(lit(0), len(_ALPHABET) + 1).alias("counts"),
            lit(0.0).alias("load"),
            lit(None).cast("double").alias("lightest"),
        )
        min_term_sum = aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        )["lightest"]
        return when(width >= MIN_CANDIDATE_LENGTH, log2(width) - min_term_sum / width)

    symbols = transform(
        split(candidate, ""), lambda character: F.position(character, lit(_ALPHABET))
    )
    return let(symbols, compute_max_entropy)


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], rule.pattern, rule.group))
            >= rule.min_length
        )

    secrets = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return transform(secrets, lambda match: _span(lit(rule.kind), match))


def _find_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    allow_pattern = rf"\A(?:{'|'.join(allow_list)})\z"

    def classify_candidate(match: Column) -> Column:
        value = match["value"]
        rules = (
            when(
                value.rlike(rf"\A[{characters}]++\z"),
                struct(
                    lit(f"entropy_{name}").alias("kind"),
                    lit(min_bits).alias("min_bits"),
                ),
            )
            for name, characters, min_bits in classes
        )
        narrowest_rule = coalesce(*rules)
        return let(
            narrowest_rule,
            lambda rule: when(
                _meets_entropy_threshold(value, rule["min_bits"]),
                _span(rule["kind"], match),
            ),
        )

    candidates = F.filter(
        _find_matches(text, _CANDIDATE),
        lambda match: ~match["value"].rlike(allow_pattern),
    )
    return F.filter(
        transform(candidates, classify_candidate), lambda span: span.isNotNull()
    )


def _meets_entropy_threshold(candidate: Column, min_bits: Column) -> Column:
    """Check whether any window of the candidate has at least `min_bits` of entropy per character.

    For a candidate shorter than one window, the threshold is scaled by log(width) / log(ENTROPY_WINDOW_SIZE).
    Long candidates are scanned in overlapping chunks, stopping at the first chunk that meets the threshold.
    """

    def scan_chunks(data: Column) -> Column:
        def chunk_peak_entropy(start: Column) -> Column:
            return peak_entropy(
                substring(
                    data, start, _WINDOWS_PER_CHUNK + ENTROPY_WINDOW_SIZE - 1
                ).cast("string")
            )

        width = least(length(data), lit(ENTROPY_WINDOW_SIZE))
        chunk_starts = sequence(
            lit(1), length(data) - width + 1, lit(_WINDOWS_PER_CHUNK)
        )
        return exists(
            chunk_starts,
            lambda start: chunk_peak_entropy(start)
            >= min_bits * log(float(ENTROPY_WINDOW_SIZE), width),
        )

    # Cast to binary for constant-time access by offset; a string would be scanned from its start.
    return let(candidate.cast("binary"), scan_chunks)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `value` and `end` offset of each regex match.

    Spark does not report match positions, so they are derived from the lengths of the matches and the gaps between.
    """

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = running_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        matches = zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _span(kind: Column, match: Column) -> Column:
    start = match["end"] - length(match["value"])
    return struct(kind.alias("kind"), start.alias("start"), match["end"].alias("end"))
