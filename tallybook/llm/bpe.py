"""Encode text to BPE token ids and decode it back using the streaming `transducers`.

Rows are independent, so no shuffle is needed. Each task processes text one megabyte at a time, splits it at
guaranteed token boundaries, and runs the transducer once for each segment that is not already cached.
"""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import AddedToken, Tokenizer

from tallybook.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    from_bytes,
    limit_arrow_batch_size,
    map_text_batches,
    to_bytes,
)
from tallybook.llm.columns import text_or_empty
from tallybook.llm.tokens import BYTE_TO_UNICODE, find_safe_split_points
from tallybook.llm.transducers import (
    MergeTransducer,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    sufficient_lookahead,
)

TOKENIZER_FILE = "word_bpe_49k.json"

# Per-task token cache limits: number of segments and characters per segment. The cache is cleared when full.
REMEMBERED_STRETCHES = 1 << 19
REMEMBERED_CHARS = 32

_FED_TOGETHER = 1 << 16

# Normalisation steps and split pattern for vocabularies that use an end-of-word suffix and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# One word of precomposed Latin or Cyrillic letters with an optional leading space; normalisation only lowercases it.
# The dotted capital I is excluded because its lowercase form ends in a combining mark.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+")


def load_vocabulary(
    path: str | None = None, markers: Sequence[str] = (), special_as_text: bool = False
) -> Vocabulary:
    """Load a `tokenizers` file on the driver, defaulting to `TOKENIZER_FILE` in TOKENIZER_DIR.

    It must be a byte-level BPE that either leaves text unchanged or lowercases it and marks word ends. Raises
    ValueError for any other tokenizer, or if a merge uses a token before the last merge that produces it.

    Each of the `markers`, such as those in `infilling`, is added as a single token with the next available id. With
    `special_as_text`, literal occurrences of the file's special tokens are encoded as ordinary text, so documents
    cannot inject an end-of-text token.
    """
    tokenizer = Tokenizer.from_file(
        str(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    tokenizer.add_tokens([AddedToken(marker, normalized=False) for marker in markers])
    config = json.loads(tokenizer.to_str())
    if not _is_streamable(config):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer whose lookahead is bounded."
        )
    ids = tokenizer.get_vocab()
    merges = config["model"]["merges"]
    suffix = config["model"]["end_of_word_suffix"]
    alphabet = [chr(code_point) for code_point in BYTE_TO_UNICODE]
    unicode_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}

    def token_to_bytes(token: str) -> bytes:
        ends_word = suffix and token.endswith(suffix)
        return (
            (f"{token.removesuffix(suffix)} " if ends_word else token)
            .translate(unicode_to_byte)
            .encode("latin-1")
        )

    tokens = [
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(ids.values()) + 1)
    ]
    added_tokens = [
        token
        for token in config["added_tokens"]
        if not (special_as_text and token["special"])
    ]
    return Vocabulary(
        ranks={
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        },
        products=[ids[left + right] for left, right in merges],
        lookahead=sufficient_lookahead(merges),
        byte_ids=[ids[char] for char in alphabet],
        last_byte_ids=[ids[char + (suffix or "")] for char in alphabet],
        added_ids={token["content"]: token["id"] for token in added_tokens},
        spellings=tokens,
        contents=[token_to_bytes(token) for token in tokens],
        normalizer=tokenizer.normalizer,
        splitter=tokenizer.pre_tokenizer,
        decodes_to_bytes=config["decoder"] is not None,
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, matching the `tokenizers` library exactly.

    No special tokens are added, but those that appear in the text get their ids. There is no truncation or padding.
    If a merge applies at several positions, the leftmost is used first. Null or empty text produces no ids. Beyond
    the row itself, working memory does not grow with text or word length, except that a normalising tokenizer must
    buffer a full run of combining marks to sort them. Duplicate rows and null `doc_id` values are preserved. Other
    columns are ignored, and empty input produces empty output.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _SegmentTokenCache(vocabulary)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": _encode_texts(batch["text"], cache)}
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_text_batches(texts_df, encode, "doc_id long, ids array<int>")


def decode_documents(
    df: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Decode `ids` into a `text` column, including special tokens, matching the `tokenizers` library.

    For a tokenizer without a decoder, the result is the token strings joined by spaces; `readable` reconstructs
    the words instead. Null and unknown ids are skipped, null or empty arrays decode to an empty string, and long
    arrays are decoded in chunks. Rows are independent, so duplicate rows and other columns are preserved, except
    that an existing `text` column is overwritten. Empty input produces empty output.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(vocabulary, readable or vocabulary.decodes_to_bytes)
        for id_lists in batches:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ).tolist()
            yield pa.array(
                [
                    _decode_ids(ids[start:end], decoder)
                    for start, end in pairwise(offsets)
                ],
                pa.string(),
            )

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", decode("ids"))


class _SegmentTokenCache(dict[str, bytes]):
    """Lazily populated cache mapping text segments between safe split points to packed 32-bit token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._stream = StreamEncoder(vocabulary)
        self._merges = MergeTransducer(vocabulary)
        self._keeps_text = vocabulary.normalizer is None

    def __missing__(self, segment: str) -> bytes:
        if len(segment) > REMEMBERED_CHARS:
            ids = array("i")
            for start in range(0, len(segment), _FED_TOGETHER):
                ids.extend(self._stream.feed(segment[start : start + _FED_TOGETHER]))
            ids.extend(self._stream.feed("", final=True))
            return ids.tobytes()
        if len(self) >= REMEMBERED_STRETCHES:
            self.clear()
        if _PLAIN_WORD.fullmatch(segment):
            word = segment if self._keeps_text else segment.lstrip().lower()
            tokens = self._merges.feed(word.encode(), ends_word=True)
        else:
            tokens = self._stream.feed(segment, final=True)
        self[segment] = encoded = array("i", tokens).tobytes()
        return encoded


def _encode_texts(texts: pa.Array, cache: _SegmentTokenCache) -> pa.Array:
    data, text_offsets = to_bytes(texts)
    ids = array("i")
    id_offsets = np.zeros(len(text_offsets), np.int32)
    for splits in _iter_split_points(data, text_offsets):
        segments = from_bytes(data, splits).dictionary_encode()
        packed_ids = [
            cache[segment]
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        encoded, offsets = to_bytes(
            pa.array(packed_ids, pa.large_binary())
            .take(segments.indices)
            .view(pa.large_string())
        )
        ends_in_slice = (text_offsets > splits[0]) & (text_offsets <= splits[-1])
        id_offsets[ends_in_slice] = (
            len(ids)
            + offsets[np.searchsorted(splits, text_offsets[ends_in_slice])]
            // ids.itemsize
        )
        ids.frombytes(encoded)
    return pa.ListArray.from_arrays(id_offsets, np.frombuffer(ids, np.int32))


def _iter_split_points(
    data: np.ndarray, text_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the split points in each `SLICE_BYTES` slice, prefixed with the last split point before that slice."""
    last_split = 0
    for start in range(0, len(data), SLICE_BYTES):
        end = min(start + SLICE_BYTES, len(data))
        safe_splits = find_safe_split_points(data[start:end]) + start
        # A split point depends on the three bytes before it and the one after, which must all be within the slice.
        safe_splits = safe_splits[(safe_splits > start + 3) & (safe_splits < end - 1)]
        splits = np.concatenate(
            [
                [last_split],
                safe_splits,
                text_offsets[(text_offsets > start) & (text_offsets <= end)],
            ]
        )
        splits.sort()
        last_split = splits[-1]
        yield splits


def _decode_ids(ids: np.ndarray, decoder: StreamDecoder) -> str:
    starts = range(0, len(ids), _FED_TOGETHER)
    return "".join(
        decoder.feed(ids[start : start + _FED_TOGETHER], start == starts[-1])
        for start in starts
    )


def _is_streamable(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or model["continuing_subword_prefix"]
        or model["ignore_merges"]
    ):
        return False
    *split_steps, byte_level_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    steps = config["normalizer"], split_steps, byte_level_step.get("use_regex")
    end_of_word_steps = (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
        [_WORD_SPLIT],
        False,
    )
    last_merge_rank = {
        left + right: rank for rank, (left, right) in enumerate(model["merges"])
    }
    return (
        steps in ((None, [], True), end_of_word_steps)
        and not byte_level_step["add_prefix_space"]
        and (
            config["decoder"] is None
            or config["decoder"]["type"] == "ByteLevel"
            and not model["end_of_word_suffix"]
        )
        and all(
            re.fullmatch(r"<[A-Za-z0-9_|/]+>", token["content"])
            for token in added_tokens
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            token["normalized"] and config["normalizer"] for token in added_tokens
        )
        and all(
            last_merge_rank.get(part, -1) < rank
            for rank, pair in enumerate(model["merges"])
            for part in pair
        )
    )
