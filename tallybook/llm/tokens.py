"""Encode texts as token ids with a `tokenizers` vocabulary, caching the ids of each distinct word."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallybook.llm.batches import (
    lengths_to_offsets,
    from_bytes,
    concat_ranges,
    to_bytes,
)

TOKEN_DTYPE = np.dtype("<u4")

# The word cache is cleared once it exceeds this many bytes.
REMEMBERED_BYTES = 16 << 20

_WORDS_PER_CALL = 512

# An optional space followed by Latin, Greek or Cyrillic letters. A byte-level pre-tokenizer does not split this further.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ʯΑ-Ρα-ωЀ-ҁ]+$"

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at 256.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


class Encoder:
    """Caching encoder that returns the same ids as the tokenizer, without added special tokens, truncation or padding.

    For a byte-level tokenizer, texts are split into words at boundaries where the tokenizer always splits, and the
    ids of each word are cached. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. `texts` must not contain nulls."""
        data, text_offsets = to_bytes(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[text_offsets] = True
        if self._by_word:
            is_split_point[find_safe_split_points(data)] = True
        split_points = np.flatnonzero(is_split_point)

        words = from_bytes(data, split_points).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        starts = starts[words.indices.to_numpy()]
        lengths = lengths[words.indices.to_numpy()]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(split_points, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any misses. `words` must be distinct."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = (
            np.asarray(pc.match_substring_regex(words.take(misses), _PLAIN_WORD), bool)
            & self._by_word
        )
        for indices, tokenize in (
            (misses[is_plain], self._by_model),
            (misses[~is_plain], self._by_tokenizer),
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            ids, ends = tokenize(words.take(indices))
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            self._bounds = np.append(
                self._bounds, len(self._ids) + np.array(ends, np.int64)
            )
            self._ids = np.append(self._ids, np.array(ids, TOKEN_DTYPE))
        return cache_indices

    def _by_model(self, words: pa.Array) -> tuple[list[int], list[int]]:
        """Tokenize plain words directly with the model, skipping pre-tokenization, which would dominate the runtime."""
        data, offsets = to_bytes(words)
        byte_level_text = BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids, ends = [], []
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            ends.append(len(ids))
        return ids, ends

    def _by_tokenizer(self, words: pa.Array) -> tuple[list[int], list[int]]:
        ids, ends = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ends += (
                len(ids)
                + np.searchsorted(encoding.word_ids, np.arange(len(batch)), "right")
            ).tolist()
            ids += encoding.ids
        return ids, ends

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.empty(0, TOKEN_DTYPE), np.zeros(1, np.int64)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer can safely be applied word by word.

    Added tokens must look like `<|name|>`, so that they never contain a split point or occur inside a plain word.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets at which a byte-level pre-tokenizer always splits.

    These are before whitespace that follows a visible character, after a lone line feed, and between a word and
    `.` or `,`. In UTF-8, all non-ASCII whitespace is two bytes starting with 0xC2 or three starting with 0xE1 to 0xE3.
    """

    def peek(positions: np.ndarray, offset: int) -> np.ndarray:
        return data.take(positions + offset, mode="clip")

    def cannot_start_3byte_space(byte: np.ndarray) -> np.ndarray:
        return (byte < 0xE1) | (byte > 0xE3)

    whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    whitespace = whitespace[
        (peek(whitespace, -1) > 0x20)
        & (peek(whitespace, -2) != 0xC2)
        & cannot_start_3byte_space(peek(whitespace, -3))
    ]
    newlines = whitespace[data[whitespace] == ord("\n")]
    newlines = newlines[
        (peek(newlines, 1) > 0x20)
        & (peek(newlines, 1) != 0xC2)
        & cannot_start_3byte_space(peek(newlines, 1))
    ]
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punctuation = punctuation[
        (peek(punctuation, -1) >= ord("a")) & (peek(punctuation, -1) <= ord("z"))
    ]
    return np.concatenate([whitespace, newlines + 1, punctuation])
