"""Tests that each corpus pipeline stage is applied to the full output of the previous stage."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallybook.llm.packing import TOKENIZER_FILE
from tallybook.llm.tables import DOCUMENT_COLUMNS
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import collect_tuples

FOOTER = "kalomi napu tawahi lomina kapu"
CLEAN_DOC_IDS = range(60)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(12)
    languages = zip(CLEAN_DOC_IDS, ["aa", "bb"] * 30)
    clean_rows = [
        (doc_id, generate_text(rng, 120, lang), lang, f"source{doc_id % 3}")
        for doc_id, lang in languages
    ]
    return [
        *clean_rows,
        *(
            (doc_id, text, "aa", "source0")
            for doc_id, text in enumerate([None, "", "12345 !!!"], 100)
        ),
        *(
            (doc_id, f"{generate_text(rng, 50)}\n{FOOTER}", "aa", None)
            for doc_id in (200, 201, 202)
        ),
        (300, clean_rows[0][1], "aa", "source1"),
        (301, clean_rows[1][1] + " strung", "bb", "source1"),
        clean_rows[2],
        (400, generate_text(rng, 20_000, "bb"), None, "source2"),
    ]


@pytest.fixture(scope="module")
def stages(spark, rows, tmp_path_factory) -> dict[str, list]:
    data_dir = tmp_path_factory.mktemp("corpus")
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    return {
        name: spark.read.parquet(f"{data_dir}/stages/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    }


def ids(rows: list) -> Counter:
    return Counter(row[0] for row in rows)


def test_all_stages_except_last_return_document_columns(stages):
    *intermediate_outputs, _ = stages.values()
    assert {tuple(row.asDict()) for rows in intermediate_outputs for row in rows} == {
        DOCUMENT_COLUMNS
    }


def test_language_id_drops_only_texts_without_detectable_language(stages, rows):
    assert ids(rows) - ids(stages["language_id"]) == Counter([100, 101, 102])
    assert [row.lang for row in stages["language_id"] if row.doc_id == 400] == ["bb"]


def test_line_dedup_keeps_duplicate_line_in_one_document(stages):
    assert ids(stages["line_dedup"]) == ids(stages["language_id"])
    assert [row.doc_id for row in stages["line_dedup"] if FOOTER in row.text] == [202]
    assert all(row.n_chars == len(row.text) for row in stages["line_dedup"])


def test_jaccard_join_keeps_one_document_per_duplicate_cluster(stages):
    assert ids(stages["jaccard_join"]) == Counter([*CLEAN_DOC_IDS, 200, 201, 202, 400])


def test_source_mixing_upsamples_documents_within_budget(stages):
    before, after = (
        sum(len(row.text.split()) for row in stages[name])
        for name in ("jaccard_join", "source_mixing")
    )
    texts = {row.doc_id: row.text for row in stages["jaccard_join"]}
    truncated = set(stages["source_mixing"]) - set(stages["jaccard_join"])
    assert len({row.source for row in truncated}) == len(truncated)
    assert all(
        texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in truncated
    )
    assert (
        before < after <= 1.5 * before
        and max(ids(stages["source_mixing"]).values()) == 2
    )


def test_packing_preserves_all_tokens_of_every_document_copy(stages):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    mixed = Counter(
        (row.doc_id, token)
        for row in stages["source_mixing"]
        for token in tokenizer.encode(row.text).ids
    )
    eos_tokens = Counter((row.doc_id, 0) for row in stages["source_mixing"])
    packed = Counter(
        (chunk.doc_id, token)
        for chunk in stages["packing"]
        for token in np.frombuffer(chunk.ids, "<u4")
    )
    assert packed == mixed + eos_tokens


def test_packed_sequences_follow_mixing_order_across_files(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr("tallybook.llm.mixing.PART_WORDS", (1000, 10_000))
    rng = random.Random(17)
    rows = [
        (doc_id, generate_text(rng, rng.randint(20, 90)), "aa", f"source{doc_id % 3}")
        for doc_id in range(2400)
    ]
    documents(spark, [*rows, (9999, "1 2 3", "aa")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    chunks = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert "dropped 1 of the 2401 documents labelled aa" in caplog.text

    files = sorted(tmp_path.glob("stages/source_mixing/*.parquet"))
    mixed = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    packed = [chunk.doc_id for chunk in chunks if chunk.start == 0]
    positions = [np.argsort(doc_ids, kind="stable") for doc_ids in (mixed, packed)]
    assert len(files) > 16 and np.corrcoef(*positions)[0, 1] > 0.99

    def compute_source_shares(subset: list) -> np.ndarray:
        token_counts = np.bincount(
            [chunk.doc_id % 3 for chunk in subset], [chunk.length for chunk in subset]
        )
        return token_counts / token_counts.sum()

    # The source weights are 3, 1 and 2, but the first source is capped at two epochs.
    assert compute_source_shares(chunks[: len(chunks) // 2]) == pytest.approx(
        [12 / 27, 5 / 27, 10 / 27], abs=0.015
    )
    assert max(Counter(packed[: len(packed) * 2 // 5]).values()) == 1


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", {None: 1, 3: 2, 4: 1}),
        ("line_dedup", {None: 1, 1: 1, 2: 1, 3: 2, 4: 1}),
        ("jaccard_join", {None: 1, 1: 1, 3: 1, 4: 1}),
        ("source_mixing", {None: 2, 3: 4, 4: 2}),
        ("packing", {None: 1, 1: 1, 2: 1, 3: 2, 4: 1}),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, expected):
    rng = random.Random(18)
    duplicate = (3, generate_text(rng, 30), "aa", "small")
    rows = [
        (None, generate_text(rng, 30)),
        (1, None),
        (2, ""),
        duplicate,
        duplicate,
        (4, generate_text(rng, 50_000), "aa", "long"),
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_clashing_columns(documents(spark, rows)), ""
    )
    assert name == "packing" or tuple(result.columns) == DOCUMENT_COLUMNS
    assert (
        ids((result.filter("start = 0") if name == "packing" else result).collect())
        == expected
    )


def test_language_id_keeps_similar_and_rare_languages(spark):
    rng = random.Random(19)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    languages = {f"l{i}": rng.sample(syllables, 20) for i in range(150)}
    rare_language = {"han": [chr(code_point) for code_point in range(0x4E00, 0x5400)]}

    def make_text(units: list[str]) -> str:
        return " ".join(
            "".join(rng.choices(units, k=rng.randint(1, 4)))
            for _ in range(rng.randint(20, 150))
        )

    labelled = [
        (make_text(units), lang)
        for lang, units in [*languages.items()] * 26 + [*rare_language.items()] * 3
    ]
    unlabelled = [(make_text(units), None) for units in languages.values()]
    noise = [
        ("2024 - 17", None),
        ("zzzz qqqq xxxx", None),
        (make_text(list("αβγδεζηθικλμ")), None),
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate([*noise, *unlabelled, *labelled])
    ]
    detected = dict(
        collect_tuples(
            corpus_pipeline.keep_known_languages(spark, documents(spark, rows), ""),
            "doc_id",
            "lang",
        )
    )

    assert min(detected) >= len(noise) and Counter(detected.values())["han"] == 3
    assert len(detected) >= 0.99 * (len(labelled) + len(unlabelled))
    assert sum(
        detected.get(doc_id) == lang
        for doc_id, lang in enumerate(languages, len(noise))
    ) >= 0.99 * len(unlabelled)


def test_language_id_without_labels_keeps_texts_containing_letters(spark):
    result = corpus_pipeline.keep_known_languages(
        spark, documents(spark, [(1, "text"), (2, "123"), (3, None)]), ""
    )
    assert collect_tuples(result, "doc_id") == [(1,)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
