"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
import regex

from eventlens.llm.language import fit_languages, identify_languages
from eventlens.llm.queries import document_languages
from eventlens.sources import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)

SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(Random(seed), 40, lang), lang)
    for lang in SYLLABLES
    for seed in range(200)
]


def grams(text: str) -> list[str]:
    padded = "^^ " + "".join(
        f"{word} " for word in regex.findall(r"\p{L}+", text.lower())
    )
    return [padded[end - 4 : end] for end in range(4, len(padded) + 1)]


def cross_entropy(text: str, corpus: list[str]) -> float:
    counts = {4: Counter(gram for doc in corpus for gram in grams(doc))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def probability(gram: str) -> float:
        if not gram:
            return 2**-16
        context_counts = [
            count
            for ngram, count in counts[len(gram)].items()
            if ngram[:-1] == gram[:-1]
        ]
        discounted = max(counts[len(gram)][gram] - 0.75, 0)
        backoff = probability(gram[1:])
        return (
            (discounted + 0.75 * len(context_counts) * backoff) / sum(context_counts)
            if context_counts
            else backoff
        )

    return -sum(math.log2(probability(gram)) for gram in grams(text)) / len(grams(text))


@pytest.fixture(scope="module")
def identifier(spark):
    edge_case_rows = [(None, "north"), ("123", "digits"), ("quux", None)]
    return fit_languages(
        table(spark, TRAINING_ROWS + edge_case_rows, SCHEMA, "spare", "gram")
    )


def test_cross_entropy_matches_interpolated_kneser_ney(spark, identifier):
    texts = ["SKOR, thul!", "ga", "ødvi 12 xq skor rnrn"]
    north_texts = [text for text, lang in TRAINING_ROWS if lang == "north"]
    bits_per_char = collect_by_doc_id(
        identify_languages(documents(spark, texts), identifier), "bits_per_char"
    )
    assert bits_per_char == pytest.approx(
        [cross_entropy(text, north_texts) for text in texts]
    )


def test_accepts_unseen_texts_and_rejects_unknown_language(spark, identifier):
    rng, langs = Random(-1), 50 * list(SYLLABLES)
    texts = [generate_text(rng, rng.randint(3, 90), lang) for lang in langs]
    english_text = "the quick brown fox jumps over the lazy dog and keeps running for quite a while"
    predictions_df = identify_languages(
        documents(spark, [*texts, english_text]), identifier
    )
    assert collect_by_doc_id(predictions_df, "lang_pred")[:-1] == langs
    assert collect_by_doc_id(predictions_df, "accepted") == [True] * len(langs) + [
        False
    ]


def test_handles_edge_case_texts_conflicting_columns_and_empty_input(spark, identifier):
    docs_df = documents(
        spark, ["1 € ́", *EDGE_CASE_TEXTS], "score", "accepted", "lang_pred"
    )
    rows = sorted(identify_languages(docs_df, identifier).drop("text").collect())
    assert [(row.lang_pred, row.score, row.accepted) for row in rows[:4]] == 4 * [
        ("und", 0, False)
    ]
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[4:])
    assert identify_languages(documents(spark, []), identifier).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("ab", "y"), ("ab", "x")], "x")]
)
def test_handles_empty_training_set_and_tied_languages(spark, rows, expected):
    identifier = fit_languages(table(spark, rows, SCHEMA))
    assert (
        identify_languages(documents(spark, ["ab"]), identifier).first().lang_pred
        == expected
    )


def test_pruned_models_respect_max_grams_and_still_identify_languages(spark):
    pruned = fit_languages(table(spark, TRAINING_ROWS, SCHEMA), max_grams=600)
    assert 0 < sum(len(model.grams) for model in pruned.models.values()) <= 600
    texts = [generate_text(Random(-2), 20, lang) for lang in SYLLABLES]
    assert collect_by_doc_id(
        identify_languages(documents(spark, texts), pruned), "lang_pred"
    ) == [*SYLLABLES]


@pytest.mark.parametrize("lacking", [0, 300])
def test_unused_ngram_budget_is_reallocated_to_large_models(spark, lacking):
    def get_model_sizes(**options) -> dict[str, int]:
        return {
            lang: len(model.grams)
            for lang, model in fit_languages(docs_df, **options).models.items()
        }

    rare_rows = [("ab", f"rare{i}") for i in range(30)]
    docs_df = table(spark, TRAINING_ROWS + rare_rows, SCHEMA)
    full_sizes = get_model_sizes()
    max_grams = sum(full_sizes.values()) - lacking
    pruned_sizes = get_model_sizes(max_grams=max_grams)
    assert all(pruned_sizes[lang] == full_sizes[lang] for _, lang in rare_rows)
    assert max_grams - len(SYLLABLES) < sum(pruned_sizes.values()) <= max_grams
    assert lacking or pruned_sizes == full_sizes


def test_held_out_accuracy_on_stored_documents(spark, stored_dir):
    docs_df = read_table(spark, stored_dir, "documents")
    held_out_df = (
        document_languages(spark, stored_dir).join(docs_df, "doc_id").filter("held_out")
    )
    assert (
        held_out_df.selectExpr("avg(int(lang = lang_pred AND accepted))").first()[0]
        > 0.98
    )
