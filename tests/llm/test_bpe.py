"""Test the streaming BPE encoder and decoder against the `tokenizers` library. Edge-case texts are synthetic."""

import hashlib
import json
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from tallybook.llm import bpe, jobs
from tallybook.llm.infilling import SentinelTokens, fill_in_middle
from tallybook.llm.transducers import (
    MergeTransducer,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    sufficient_lookahead,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    with_clashing_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *(
        "the",
        "Ab",
        "ing",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "Жук",
        "ǅ",
        "ﬁ",
        "e\u0301",
        "\u0301\u0323",
        "\u212b",
        "漢字",
        "😀",
        "<\u0338",
    ),
    *(
        "\u1100",
        "\u1161",
        "\u11a8",
        "\U0001e4d0",
        "\U00010d50",
        "7",
        "42",
        "½",
        ".",
        ",",
        "!?",
        "-" * 9,
        "\0",
        "</w>",
    ),
    *(
        "'",
        "'s",
        "'LL",
        "'re",
        "'l",
        " ",
        " ",
        "   ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
        "a" * 40,
        " " * 20,
    ),
]


@cache
def both(name: str) -> tuple[Vocabulary, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.load_vocabulary(path), Tokenizer.from_file(path)


def expected_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)
    ]


def iter_random_chunks(sequence, rng: random.Random, max_chunk_size: int):
    start = 0
    while start < len(sequence):
        end = start + rng.randint(0, max_chunk_size)
        yield sequence[start:end]
        start = end


def apply_merges_sequentially(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for pair in merges:
        i = 0
        while i < len(tokens):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
            i += 1
    return tokens


def test_merge_chain_requires_full_lookahead():
    chain = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert apply_merges_sequentially("abcd", chain) == ["ab", "cd"]
    assert apply_merges_sequentially("abcde", chain) == ["a", "bc", "de"]
    assert [sufficient_lookahead(merges) for merges in (chain, chain[::-1], [])] == [
        4,
        1,
        0,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 5:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    lookahead = sufficient_lookahead(merges)
    for _ in range(20):
        word = "".join(rng.choices(tokens, k=lookahead + 4))
        merged = apply_merges_sequentially(word, merges)
        stable = [
            token
            for token, end in zip(merged, accumulate(map(len, merged)))
            if end <= len(word) - lookahead
        ]
        for suffix in product("ab", repeat=4):
            assert (
                apply_merges_sequentially(word + "".join(suffix), merges)[: len(stable)]
                == stable
            )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_for_any_chunking(name):
    (vocabulary, tokenizer), rng = both(name), random.Random(1)
    encoder = StreamEncoder(vocabulary)
    for text in make_edge_case_texts(1500):
        ids = [
            token
            for chunk in iter_random_chunks(text, rng, 7)
            for token in encoder.feed(chunk)
        ]
        assert ids + encoder.feed("", final=True) == expected_ids(tokenizer, text), text


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("alphabet", ["a", "etaoinshr", "漢字の", "-=!'", " \n", "a1"])
def test_long_word_is_streamed_with_bounded_buffer(name, alphabet):
    (vocabulary, tokenizer), rng = both(name), random.Random(2)
    text = "".join(rng.choices(alphabet, k=20_000))
    encoder = StreamEncoder(vocabulary)
    max_buffered = MergeTransducer(vocabulary).window + 30
    ids = []
    for chunk in iter_random_chunks(text, rng, 200):
        ids += encoder.feed(chunk)
        assert encoder.held <= max_buffered < 600
    assert ids + encoder.feed("", final=True) == expected_ids(tokenizer, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_matches_reference_for_any_chunking(name):
    (vocabulary, tokenizer), rng = both(name), random.Random(3)
    decoder = StreamDecoder(vocabulary, vocabulary.decodes_to_bytes)
    for _ in range(500):
        ids = np.array(
            [
                rng.randrange(rng.choice([256, 256, 52_000]))
                for _ in range(rng.randrange(12))
            ],
            int,
        )
        text = "".join(
            map(decoder.feed, iter_random_chunks(ids, rng, 2))
        ) + decoder.feed(ids[:0], final=True)
        assert text == tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def test_combining_marks_use_bounded_buffer_when_no_reordering_is_needed():
    vocabulary, tokenizer = both("byte_bpe_50k.json")
    encoder = StreamEncoder(vocabulary)
    text = "e" + "\u0301\u0323" * 5000
    ids = []
    for chunk in iter_random_chunks(text, random.Random(5), 200):
        ids += encoder.feed(chunk)
        assert encoder.held < 600
    assert ids + encoder.feed("", final=True) == expected_ids(tokenizer, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_sentinels_are_single_tokens_and_special_tokens_cannot_be_injected(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    vocabulary = bpe.load_vocabulary(path, SentinelTokens(), special_as_text=True)
    tokenizer = Tokenizer.from_file(path)
    vocab_size = tokenizer.get_vocab_size()
    eos_id = tokenizer.token_to_id("<|endoftext|>")
    tokenizer.add_tokens(
        [AddedToken(sentinel, normalized=False) for sentinel in SentinelTokens()]
    )
    tokenizer.encode_special_tokens = True

    examples = fill_in_middle(
        documents(spark, list(enumerate(make_edge_case_texts(1000)))),
        rate_percent=100,
        spm_percent=0,
    )
    encoded = dict(bpe.encode_documents(examples.coalesce(1), vocabulary).collect())
    assert encoded == {
        row.doc_id: expected_ids(tokenizer, row.text) for row in examples.collect()
    }
    for ids in encoded.values():
        assert [token - vocab_size for token in ids if token >= vocab_size] == [
            0,
            1,
            2,
        ] and eos_id not in ids


def test_decoder_buffers_incomplete_utf8_character():
    vocabulary, _ = both("byte_bpe_50k.json")
    decoder = StreamDecoder(vocabulary, as_bytes=True)
    assert [
        decoder.feed(np.array([vocabulary.byte_ids[byte]])) for byte in "😀".encode()
    ] == ["", "", "", "😀"]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows_match_reference_with_small_slices_and_cache(
    spark, monkeypatch, name
):
    monkeypatch.setattr(bpe, "SLICE_BYTES", 997)
    monkeypatch.setattr(bpe, "REMEMBERED_STRETCHES", 50)
    (vocabulary, tokenizer), rng = both(name), random.Random(4)
    unicode_text = " ".join(
        f"{chr(code_point)} a{chr(code_point)}" for code_point in range(1, 0x600)
    )
    texts = [
        None,
        "",
        " ",
        unicode_text,
        generate_text(rng, 60_000),
        "ř" * 100_000,
        *make_edge_case_texts(3000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    encoded = bpe.encode_documents(
        with_clashing_columns(documents(spark, rows)), vocabulary
    )
    result = bpe.decode_documents(encoded, vocabulary).collect()

    assert Counter((row.doc_id, tuple(row.ids)) for row in result) == Counter(
        (doc_id, tuple(expected_ids(tokenizer, text))) for doc_id, text in rows
    )
    assert all(
        row.text == tokenizer.decode(row.ids, skip_special_tokens=False)
        for row in result
    )
    if vocabulary.decodes_to_bytes:
        assert Counter(row.text for row in result) == Counter(
            text or "" for _, text in rows
        )


def test_decoding_skips_invalid_ids_and_preserves_other_columns(spark):
    vocabulary, tokenizer = both("word_bpe_49k.json")
    ids = expected_ids(tokenizer, "Žluťoučký  kůň!")
    df = spark.createDataFrame(
        [(None, "old", 1), ([], "old", 2), ([None, -1, *ids, 10**6], None, None)],
        "ids array<int>, text string, k int",
    )
    decoded = bpe.decode_documents(df, vocabulary, readable=True)
    assert [row[1:] for row in decoded.collect()] == [
        ("", 1),
        ("", 2),
        ("žluťoučký kůň ! ", None),
    ]
    assert bpe.decode_documents(
        bpe.encode_documents(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_sample_corpus_matches_reference_without_shuffle(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    (_, tokenizer), expected = both("word_bpe_49k.json"), []
    for row in read_sample_rows("documents"):
        ids = expected_ids(tokenizer, row["text"])
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    result = jobs.bpe_round_trips(spark, get_sample_dir())
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("fault", ["normalizer", "order"])
def test_rejects_tokenizer_without_bounded_lookahead(tmp_path, fault):
    config = json.loads(both("byte_bpe_50k.json")[1].to_str())
    if fault == "order":
        config["model"]["merges"].reverse()
    else:
        config["normalizer"] = {
            "type": "Strip",
            "strip_left": True,
            "strip_right": True,
        }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="lookahead"):
        bpe.load_vocabulary(str(tmp_path / "other.json"))
