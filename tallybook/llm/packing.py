"""Pack tokenised documents into training sequences using online sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing") counts the open sequences at each
fill level and places each piece so as to minimise the sum of the squared counts. This keeps a wide range of gap
sizes available, so later pieces are likely to find an exact fit.

Each task packs its own input partition, so no text or tokens are shuffled.
"""

import os
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm.batches import map_text_batches
from tallybook.llm.columns import text_or_empty
from tallybook.llm.tables import with_storage_position
from tallybook.llm.tokens import TOKEN_DTYPE, Encoder

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
MAX_BUFFERED_TOKENS = 8 << 20

_MAX_DOCUMENT_TOKENS = 1 << 31

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous span of tokens beginning at token offset `start` of the document at input `position`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes
    position: int = 0

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_DTYPE.itemsize

    def part(self, offset: int, length: int) -> "Piece":
        ids = self.ids[
            offset * TOKEN_DTYPE.itemsize : (offset + length) * TOKEN_DTYPE.itemsize
        ]
        return Piece(
            self.doc_id, self.doc_tokens, self.start + offset, ids, self.position
        )


class SumOfSquaresPacker:
    """Online bin packer that indexes one task's open sequences, each a list of pieces, by fill level."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._start_afresh()

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Place a piece at the lowest-cost fill level (the fullest on ties). Return the completed sequence, if any."""
        cost_deltas = (
            self._leaving[: self._capacity - piece.length + 1]
            + self._entering[piece.length :]
        )
        level = len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())
        sequence = self._at_level[level].pop() if level else []
        sequence.append(piece)
        if level:
            self._recount(level, -1)
        if level + piece.length == self._capacity:
            return [sequence]
        self._at_level[level + piece.length].append(sequence)
        self._recount(level + piece.length, +1)
        return []

    def finish(self, top_up: bool) -> list[list[Piece]]:
        """Flush and return all open sequences. With `top_up`, first split the emptiest to fill the fullest."""
        pending = deque(
            sequence
            for level in sorted(self._at_level)
            for sequence in self._at_level[level]
        )
        self._start_afresh()
        finished = []
        while pending:
            sequence = pending.pop()
            gap = self._capacity - sum(piece.length for piece in sequence)
            while top_up and gap and pending:
                piece = pending[0].pop()
                if piece.length > gap:
                    pending[0].append(piece.part(gap, piece.length))
                elif not pending[0]:
                    pending.popleft()
                sequence.append(piece.part(0, gap))
                gap -= sequence[-1].length
            finished.append(sequence)
        return finished

    def _recount(self, level: int, delta: int) -> None:
        """Update the marginal costs of a fill level and adjust the open sequence count by `delta`.

        With n sequences at a level, removing one changes n * n by 1 - 2n and adding one changes it by 1 + 2n.
        """
        num_sequences = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * num_sequences if num_sequences else np.inf
        self._entering[level] = 1 + 2 * num_sequences
        self.unfinished += delta

    def _start_afresh(self) -> None:
        """Reset the packer. Empty and full sequences are not counted, so those two levels have zero cost."""
        self.unfinished = 0
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)
        self._leaving = np.append(0.0, np.full(self._capacity, np.inf))
        self._entering = np.append(np.ones(self._capacity), 0.0)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    top_up: bool = True,
    open_tokens: int = MAX_BUFFERED_TOKENS,
    keep_order: bool = False,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per piece.

    The output columns are `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.

    Each document is encoded as its token IDs followed by `eos_id`, stored in `ids` as little-endian uint32. It
    fills as many complete sequences as possible, and the remainder is placed as one piece. With `top_up`, a few of
    those pieces are split when open sequences are flushed, so at most one sequence per flush needs padding. The
    tokenizer file is read on the driver and defaults to `TOKENIZER_FILE` in the `$TOKENIZER_DIR` directory.

    `open_tokens` bounds per-task memory: once the total capacity of a task's open sequences reaches this limit, they
    are all flushed. This affects which pieces share a sequence but never drops tokens.

    With `keep_order`, documents are packed in the table's write order, sequences never span input files, and
    `sequence_id` increases with the position of the sequence's first piece. Otherwise, IDs increase with the input
    partition, and the packing order within a partition depends only on row content. In both cases IDs are not
    consecutive, and task retries produce the same result.

    A null or empty text is encoded as just `eos_id`. Duplicate rows are packed once per occurrence, and `doc_id` may
    be null. Other columns are ignored, and empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text("utf-8")

    def get_positional_id(sequence: list[Piece]) -> int:
        return (
            sequence[0].position * (_MAX_DOCUMENT_TOKENS // capacity + 1)
            + sequence[0].start // capacity
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        packer = SumOfSquaresPacker(capacity)
        current_part = None
        id_counter = count(TaskContext.get().partitionId() << 32)
        assign_id = get_positional_id if keep_order else lambda _: next(id_counter)
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            finished = []
            for part, document in zip(
                batch["part"].to_pylist(), _tokenize_documents(batch, encoder, eos_id)
            ):
                if part != current_part or packer.unfinished * capacity >= open_tokens:
                    finished += packer.finish(top_up)
                    current_part = part
                for start in range(0, document.length, capacity):
                    finished += packer.place(document.part(start, capacity))
            yield _sequences_to_batch(finished, assign_id)
        yield _sequences_to_batch(packer.finish(top_up), assign_id)

    if keep_order:
        rows = with_storage_position(docs, "doc_id", "text")
        sort_keys = ["position"]
    else:
        rows = docs.select(
            "doc_id", "text", lit(0).alias("position"), lit(0).alias("part")
        )
        sort_keys = [xxhash64("doc_id"), "doc_id", "text"]
    texts = rows.withColumn("text", text_or_empty()).sortWithinPartitions(*sort_keys)
    return map_text_batches(texts, pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with its unpadded token count (`tokens`) and its `ids`.

    `ids` is padded to `capacity` unless `tokens` is a power of two. `pieces` is the output of `pack_documents`, so
    only `doc_id` can be null and no group exceeds `capacity` rows. Other columns are ignored, and empty input
    produces an empty result.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = rpad(
        "ids",
        capacity * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return sequences.withColumn(
        "ids", when(bit_count("tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def _tokenize_documents(
    batch: pa.RecordBatch, encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    ids, offsets = encoder.encode(batch["text"])
    eos_bytes = np.array(eos_id, TOKEN_DTYPE).tobytes()
    rows = zip(
        batch["doc_id"].to_pylist(),
        batch["position"].to_pylist(),
        offsets.tolist(),
        offsets[1:].tolist(),
    )
    for doc_id, position, start, end in rows:
        yield Piece(
            doc_id, end - start + 1, 0, ids[start:end].tobytes() + eos_bytes, position
        )


def _sequences_to_batch(
    sequences: list[list[Piece]], assign_id: Callable[[list[Piece]], int]
) -> pa.RecordBatch:
    rows = []
    for sequence, sequence_id in zip(sequences, map(assign_id, sequences)):
        offset = 0
        for piece in sequence:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))
