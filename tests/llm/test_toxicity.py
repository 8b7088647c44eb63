"""Tests for the toxicity tagger. The toxic terms are synthetic."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from eventlens.llm.crf import forward_backward
from eventlens.llm.queries import toxicity_scores
from eventlens.llm.toxicity import fit_from_labels, fit_from_spans, score_toxicity
from eventlens.sources import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)

INSULTS = ["blorft", "zwibbly", "quaxmire"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(rng: Random) -> str:
    return f"{generate_text(rng, 15)} {rng.choice(INSULTS)} {generate_text(rng, 15)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(8)
    near_duplicates = [
        f"{generate_text(rng, 2)} a harmless daffodil here blorft" for _ in range(30)
    ]
    toxic_texts = [generate_toxic_text(rng) for _ in range(120)] + near_duplicates
    texts = [
        *toxic_texts,
        *(generate_text(rng, 30) + " a here" for _ in range(600)),
        None,
        "blorft",
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts) - 1)]
    edge_case_labels = [(0, 0), (None, 1), (len(texts) - 1, None), (10**6, 1)]
    docs_df = documents(spark, texts, "toxic", "spans")
    return fit_from_labels(
        docs_df, table(spark, labels + edge_case_labels, LABELS_SCHEMA, "text")
    )


@pytest.mark.parametrize("offsets", [[0, 1], [0, 2], [0, 7], [0, 0, 3, 3, 4, 10]])
def test_marginals_match_brute_force_enumeration(offsets):
    scores = np.random.default_rng(9).normal(0, 3, offsets[-1])
    tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    in_same_chain = ~np.isin(np.arange(1, len(scores)), offsets)
    weights = np.exp(tag_sequences @ scores + 1.5 * pairs @ in_same_chain)
    marginals = forward_backward(scores, 1.5, np.array(offsets))
    assert marginals.single == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.paired == pytest.approx(weights @ pairs / weights.sum())
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))


def test_long_chain_with_extreme_scores_does_not_overflow():
    scores = np.repeat([500.0, -500.0], 100_000)
    unary_marginals = forward_backward(scores, 9.0, np.array([0, len(scores)])).single
    assert np.allclose(unary_marginals, scores > 0)


def test_span_offsets_locate_toxic_terms_at_any_position(spark, model):
    texts = [
        "😀 é Blorft, zwibbly skor quaxmire",
        generate_text(Random(10), 50_000) + " blorft",
    ]
    rows = sorted(score_toxicity(documents(spark, texts), model).collect())
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in rows
    ]
    assert span_texts == [["Blorft, zwibbly", "quaxmire"], ["blorft"]]
    assert all(row.is_toxic for row in rows)


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    assert (
        not score_toxicity(documents(spark, ["harmless daffodil"]), model)
        .first()
        .is_toxic
    )


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(spark, model):
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, EDGE_CASE_TEXTS, "score", "spans"), model),
        "score",
    )
    assert scores[:3] == [0, 0, 0] and all(0 < score < 0.1 for score in scores[3:])
    assert scores[4] == scores[5]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_fit_from_spans_learns_positive_coupling_between_adjacent_words(spark):
    rng = Random(11)
    rows = [
        (f"blorft zwibbly quaxmire {generate_text(rng, 9)}", [(0, 23), None])
        for _ in range(50)
    ]
    rows += [(generate_text(rng, 12), None) for _ in range(200)] + [(None, [(3, 1)])]
    annotated_df = table(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    model = fit_from_spans(annotated_df)
    assert model.tagger.coupling > 0
    scored_df = score_toxicity(
        documents(spark, ["ga quaxmire zwibbly blorft", "ga ga"]), model
    )
    assert collect_by_doc_id(scored_df, "spans") == [
        [(3, 26)],
        [],
    ] and collect_by_doc_id(scored_df, "is_toxic") == [True, False]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(0, 1), (1, 0)]])
def test_insufficient_labels_produce_zero_scores(spark, labels):
    docs_df = documents(spark, ["blorft", ""])
    model = fit_from_labels(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert collect_by_doc_id(score_toxicity(docs_df, model), "score") == [0, 0]


def test_held_out_accuracy_on_stored_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.02
