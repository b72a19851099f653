"""Streaming encoders and decoders that the BPE operators use to process input in chunks within each task.

Future bytes can change only the last few tokens of a word. The bound depends only on the merge list (Berglund
and van der Merwe, "Formalizing BPE Tokenization"), so all earlier tokens can be emitted and dropped from the
buffer, regardless of word or text length.
"""

import codecs
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from tallybook.llm.batches import to_bytes

_NO_MERGE_RANK = 1 << 29
_FEED_CHUNK_CHARS = 4096

# The pre-tokenizer patterns look at most this many characters ahead, e.g. for the contraction 'll.
_PATTERN_LOOKAHEAD = 3


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. The merge with rank `ranks[left, right]` produces the token `products[rank]`.

    A byte's initial token id comes from `byte_ids`, or from `last_byte_ids` if it ends a word. Indexed by token id,
    `spellings` holds the vocabulary strings and `contents` the decoded bytes, with end of word as a space.
    """

    ranks: dict[tuple[int, int], int]
    products: list[int]
    lookahead: int
    byte_ids: list[int]
    last_byte_ids: list[int]
    added_ids: dict[str, int]
    spellings: list[str]
    contents: list[bytes]
    normalizer: Normalizer | None
    splitter: PreTokenizer
    decodes_to_bytes: bool


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Return an upper bound on the number of trailing bytes whose tokenization can change with further input.

    A change propagates left only when a merge joins an unchanged token to a changed one, and merges are applied in
    rank order. `max_distance` tracks how far from the end each token can start if it is the first changed token.
    """
    max_distance: Counter[str] = Counter()
    for left, right in merges:
        max_distance[left] = max_distance[left + right] = max(
            max_distance[left], max_distance[right] + len(left)
        )
    return max(max_distance.values(), default=0)


class MergeTransducer:
    """Applies BPE merges to a byte stream word by word, buffering at most two lookaheads plus two tokens of bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # The last byte seen is also unstable, since it may turn out to end the word.
        self._unsettled = vocabulary.lookahead + 1
        self.window = 2 * (self._unsettled + max(map(len, vocabulary.contents)))
        self.pending = b""

    def feed(self, data: bytes, ends_word: bool) -> list[int]:
        """Consume more bytes of the current word and return the token ids that are now stable."""
        data, start, ids = self.pending + data, 0, []
        while len(data) - start > self.window:
            stable_end = start + self.window - self._unsettled
            for token in self._merged(
                data[start : start + self.window], ends_word=False
            ):
                end = start + len(self._vocabulary.contents[token])
                if end > stable_end:
                    break
                ids.append(token)
                start = end
        self.pending = b"" if ends_word else data[start:]
        return (
            ids + self._merged(data[start:], ends_word=True)
            if ends_word and data
            else ids
        )

    def _merged(self, data: bytes, ends_word: bool) -> list[int]:
        """Repeatedly apply the lowest-ranked merge, leftmost first, until no merge applies."""
        vocabulary = self._vocabulary
        get_rank = vocabulary.ranks.get
        merged_ids = vocabulary.products
        tokens = [*map(vocabulary.byte_ids.__getitem__, data), None]
        if ends_word:
            tokens[-2] = vocabulary.last_byte_ids[data[-1]]
        ranks = [*map(get_rank, pairwise(tokens), repeat(_NO_MERGE_RANK))]
        while (min_rank := min(ranks)) != _NO_MERGE_RANK:
            i = ranks.index(min_rank)
            del tokens[i], ranks[i]
            tokens[i] = merged_id = merged_ids[min_rank]
            # Index -1 wraps around to the trailing None sentinel, so neither end needs a bounds check.
            ranks[i - 1] = get_rank((tokens[i - 1], merged_id), _NO_MERGE_RANK)
            ranks[i] = get_rank((merged_id, tokens[i + 1]), _NO_MERGE_RANK)
        return tokens[:-1]


class StreamEncoder:
    """Incrementally encodes text to token ids, independent of chunk boundaries. A `final` chunk ends the current text.

    Each stage buffers only what further input could change: a partial added token, a letter with its combining
    marks if there is a normalizer, the last characters of a word, and the merge lookahead.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._added = re.compile(
            f"({'|'.join(map(re.escape, vocabulary.added_ids)) or '(?!)'})"
        )
        self._added_length = max(map(len, vocabulary.added_ids), default=1)
        self._merges = MergeTransducer(vocabulary)
        self._raw = self._unsplit = ""

    @property
    def held(self) -> int:
        """The number of characters and bytes currently buffered."""
        return len(self._raw) + len(self._unsplit) + len(self._merges.pending)

    def feed(self, text: str, final: bool = False) -> list[int]:
        """Consume the next chunk of text and return the token ids that are now stable."""
        ids = []
        for start in range(0, len(text) or 1, _FEED_CHUNK_CHARS):
            chunk = text[start : start + _FEED_CHUNK_CHARS]
            is_last = final and start + _FEED_CHUNK_CHARS >= len(text)
            *segments, remainder = self._added.split(self._raw + chunk)
            for preceding_text, added_token in zip(segments[::2], segments[1::2]):
                ids += [
                    *self._words(preceding_text, final=True),
                    self._vocabulary.added_ids[added_token],
                ]
            split_point = (
                len(remainder)
                if is_last
                else max(len(remainder) - self._added_length, 0)
            )
            if not is_last and self._vocabulary.normalizer is not None:
                split_point = _last_starter(remainder, split_point, len(chunk))
            ids += self._words(remainder[:split_point], is_last)
            self._raw = remainder[split_point:]
        return ids

    def _words(self, text: str, final: bool) -> list[int]:
        normalizer, ids = self._vocabulary.normalizer, []
        text, self._unsplit = (
            self._unsplit
            + (text if normalizer is None else normalizer.normalize_str(text)),
            "",
        )
        stable_end = len(text) if final else len(text) - _PATTERN_LOOKAHEAD
        for _, (start, end) in self._vocabulary.splitter.pre_tokenize_str(text):
            if end > stable_end:
                # A word longer than a contraction is a run of one character class, so splitting can resume mid-word.
                resume_at = (
                    stable_end - 1 if stable_end - start > _PATTERN_LOOKAHEAD else start
                )
                self._unsplit = text[resume_at:]
                return ids + self._merges.feed(
                    text[start:resume_at].encode(), ends_word=False
                )
            ids += self._merges.feed(text[start:end].encode(), ends_word=True)
        return ids


class StreamDecoder:
    """Incrementally decodes token ids to text, independent of chunk boundaries. A `final` chunk ends the current text.

    The only state is an incomplete UTF-8 sequence (at most three bytes) and whether a token has been emitted yet.
    With `as_bytes`, tokens decode to their raw bytes; otherwise their vocabulary strings are joined with spaces.
    """

    def __init__(self, vocabulary: Vocabulary, as_bytes: bool):
        prefixed_tokens = (
            f" {token}".encode() if token else b"" for token in vocabulary.spellings
        )
        self._pieces = pa.array(
            vocabulary.contents if as_bytes else prefixed_tokens, pa.large_binary()
        )
        self._separator = self._to_skip = 0 if as_bytes else 1
        self._unfinished = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Consume ids and return the completed characters. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._pieces))]
        token_bytes, _ = to_bytes(self._pieces.take(valid_ids).view(pa.large_string()))
        data = self._unfinished + token_bytes[self._to_skip :].tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        if final or len(token_bytes):
            self._to_skip = self._separator if final else 0
        return text


def _last_starter(text: str, max_index: int, max_lookback: int) -> int:
    """Return the last index up to `max_index` whose character cannot combine with the previous one.

    Searches at most `max_lookback` characters and returns 0 if none is found.
    """
    for index in range(max_index, max(max_index - max_lookback, 0), -1):
        is_hangul_vowel_or_final = "\u1160" <= text[index] <= "\u11ff"
        if not is_hangul_vowel_or_final and not unicodedata.category(
            text[index]
        ).startswith("M"):
            return index
    return 0
