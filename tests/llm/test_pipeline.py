"""End-to-end tests for the corpus pipeline. The texts and the toxic term are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eventlens.session import materialize
from eventlens.sources import read_table
from tests.llm.corpus import generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "accepted",
    "spans",
    "document",
    "cleaned",
    "n_removed_lines",
    "kept",
)
FOOTER = "skor thul garn ødvi"

CLEAN, TOXIC = range(400), range(400, 440)
NOISE, NULL, EMPTY, ONLY_FOOTER, COPY, NEAR_COPY, LONG = range(440, 447)


def write_corpus(spark, folder, docs, labels) -> str:
    table(spark, docs, DOCUMENTS_SCHEMA, *CONFLICTING_COLUMNS).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    rng = Random(15)
    texts = [f"{generate_text(rng, 60)}\n{FOOTER}" for _ in CLEAN]
    texts += [
        f"{generate_text(rng, 100)} blorft {generate_text(rng, 100)}" for _ in TOXIC
    ]
    texts += ["qwxz jjj fyq " * 20, None, "", FOOTER, texts[0], f"ga {texts[1]}"]
    texts += [generate_text(rng, 30_000)]
    docs = [
        (n, text, "north" if n < NOISE else None, f"s{n % 12}", 0)
        for n, text in enumerate(texts)
    ]
    docs += [docs[2], (None, generate_text(rng, 60), None, None, None)]
    labels = [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, labels)

    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_drops_expected_documents_and_preserves_schema(stage_results):
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in stage_results
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {NOISE, NULL, EMPTY},
        set(TOXIC),
        {ONLY_FOOTER},
        {COPY, NEAR_COPY},
        set(),
    ]
    assert all(df.dtypes == stage_results[0].dtypes for df in stage_results[:-1])


def test_packed_tokens_match_cleaned_texts(stage_results, tokenizer_dir):
    cleaned_rows, packed_rows = (df.collect() for df in stage_results[-2:])
    assert len(cleaned_rows) == len(CLEAN) + 2
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    for row in cleaned_rows:
        assert (
            FOOTER not in row.text
            and row.n_chars == len(row.text)
            and row.score == "extra"
        )
        chunks = sorted(
            (chunk.piece, chunk.token_ids)
            for chunk in packed_rows
            if chunk.doc_id == row.doc_id
        )
        token_ids = np.frombuffer(
            b"".join(token_bytes for _, token_bytes in chunks), "<u4"
        ).tolist()
        assert token_ids == [*tokenizer.encode(row.text).ids, 2]


def test_text_duplicated_across_sources_is_packed_once(spark, tmp_path):
    rng = Random(16)
    text = "\n".join(generate_text(rng, 30) for _ in range(4))
    docs_df = table(
        spark,
        [(n, text, "north", f"s{n}", len(text)) for n in range(12)],
        DOCUMENTS_SCHEMA,
    )
    for stage in (corpus_pipeline.strip_boilerplate, corpus_pipeline.keep_one_of_each):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert docs_df["doc_id", "text"].collect() == [(0, text)]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert {chunk.doc_id for chunk in packed_df.collect()} == {0}


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
