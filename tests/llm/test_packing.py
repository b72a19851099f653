"""Test that sum-of-squares sequence packing places every token exactly once."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybook.llm import jobs
from tallybook.llm.packing import (
    TOKENIZER_FILE,
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tallybook.llm.tokens import Encoder
from tests.llm.support import (
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1f",
    "a",
    "Word",
    "'s",
    "é",
    "語",
    "😀",
    "7",
    ".",
]
TEXT_FRAGMENTS += [",", "\n", "\r", "жук", "×", "<|endoftext|>"]


def vocabulary(name: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_str(vocabulary())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    return Encoder(vocabulary(request.param)), Tokenizer.from_str(
        vocabulary(request.param)
    )


def filled(pieces: list) -> dict[int, int]:
    """Return the token count per sequence, asserting that its pieces have no gaps or overlaps."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    return token_counts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch, token_ids):
    monkeypatch.setattr("tallybook.llm.tokens.REMEMBERED_BYTES", 100)
    encoder = Encoder(vocabulary())
    rng = random.Random(1)
    for text in (generate_text(rng, 50) for _ in range(5)):
        assert [*encoder.encode(pa.array([text]))[0], 0] == token_ids(text)


def test_each_placement_minimizes_sum_of_squares():
    capacity, rng = 20, random.Random(2)
    packer, level_counts = SumOfSquaresPacker(capacity), Counter()

    def simulate_placement(level: int, size: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + size] if level + size < capacity else [])
        )

    for size in rng.choices(range(1, capacity + 1), k=1000):
        candidates = [level for level in (0, *level_counts) if level + size <= capacity]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(count**2 for count in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert len(packer.place(Piece(0, size, 0, bytes(4 * size)))) == (
            best_level + size == capacity
        )
        level_counts = simulate_placement(best_level, size)
    assert (
        Counter(
            sum(piece.length for piece in sequence)
            for sequence in packer.finish(top_up=False)
        )
        == level_counts
    )


def test_edge_case_documents_can_be_reconstructed_from_pieces(spark, token_ids):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60), "bb")) for doc_id in range(200)
    ]
    rows += [(200, None), (201, ""), (202, generate_text(rng, 30_000)), (None, "no id")]
    pieces = pack_documents(
        with_clashing_columns(documents(spark, rows)), capacity=64, open_tokens=8 * 64
    ).collect()

    rebuilt = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(rebuilt[piece.doc_id])
        rebuilt[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert rebuilt == {doc_id: token_ids(text) for doc_id, text in rows}
    assert all(piece.doc_tokens == len(rebuilt[piece.doc_id]) for piece in pieces)
    assert max(filled(pieces).values()) == 64


def test_packing_preserves_duplicates_and_is_independent_of_input_order(spark):
    rows = [(doc_id % 30, "word " * (doc_id % 30)) for doc_id in range(60)]
    pieces = pack_documents(documents(spark, rows, partitions=1), capacity=32).collect()
    reversed_input_pieces = pack_documents(
        documents(spark, rows[::-1], partitions=1), capacity=32
    ).collect()
    assert pieces == reversed_input_pieces
    assert Counter(
        piece.doc_id for piece in pieces if piece.start == 0
    ) == dict.fromkeys(range(30), 2)
    assert pack_documents(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("kept_as", ["files", "rows", "files read twice"])
def test_keep_order_assigns_sequence_ids_in_write_order(spark, tmp_path, kept_as):
    # Later files are larger, so Spark reads them first.
    text_expr = "array_join(transform(sequence(0, id), word -> md5(concat(id, ':', word))), ' ') AS text"
    docs = spark.range(0, 90, numPartitions=12).selectExpr("id AS doc_id", text_expr)
    if kept_as != "rows":
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs")).coalesce(2)
    copies = 2 if kept_as == "files read twice" else 1
    pieces = pack_documents(
        docs.union(docs) if copies == 2 else docs, capacity=256, keep_order=True
    ).collect()

    sorted_pieces = sorted(pieces, key=lambda piece: piece.sequence_id)
    sequence_starts = [
        (piece.doc_id, piece.start) for piece in sorted_pieces if piece.offset == 0
    ]
    assert copies == 2 or sequence_starts == sorted(sequence_starts)
    assert Counter(
        piece.doc_id for piece in pieces if piece.start == 0
    ) == dict.fromkeys(range(90), copies)
    assert (
        sum(count != 256 for count in filled(pieces).values()) <= 12
        and max(filled(pieces).values()) == 256
    )


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b c d", 11)])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, token_ids, text, padding
):
    (sequence,) = assemble_sequences(
        pack_documents(documents(spark, [(1, text)]), capacity=16), 16, pad_id=7
    ).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist() == token_ids(text) + [7] * padding
    )


def test_sample_corpus_is_packed_with_at_most_one_padded_sequence(spark, token_ids):
    ids = {
        row["doc_id"]: np.array(token_ids(row["text"]), "<u4")
        for row in read_sample_rows("documents")
    }
    pieces = jobs.packed_pieces(spark, get_sample_dir()).collect()
    assert all(
        zlib.crc32(ids[doc_id][start : start + length]) == crc
        for doc_id, start, length, crc, *_ in pieces
    )
    token_counts = filled(pieces)
    assert sum(token_counts.values()) == sum(map(len, ids.values()))
    assert sum(count != 1024 for count in token_counts.values()) <= 1
