"""Tests for boilerplate removal based on the number of sites containing each line."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from eventlens.llm.boilerplate import (
    find_boilerplate_lines,
    remove_lines,
    find_template_lines,
)
from eventlens.llm.queries import cleaned_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text, table
from tests.support import assert_same_rows, run_reference_sql

SCHEMA = "doc_id long, text string, source string"
JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [100, -1], ids=["broadcast", "joined"]
)


def cleaned(spark, rows, limit):
    indexed_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = table(
        spark,
        indexed_rows,
        SCHEMA,
        "doomed",
        "digest",
        "line",
        "site",
        "n_removed_lines",
    )
    return remove_lines(
        docs, find_boilerplate_lines(docs, min_sites=3), max_broadcast_lines=limit
    )


@JOIN_STRATEGIES
def test_removes_only_lines_meeting_min_sites(spark, limit):
    rows = [
        ("menu\n\nown\nmenu", "a"),
        (" menu\r\n\npair\n", "b"),
        ("menu\n\npair", ""),
    ]
    rows += [("menu", None), ("pair", None), *(5 * [("own", "a")])]
    result = cleaned(spark, rows, limit)
    assert collect_by_doc_id(result, "text") == [
        "\nown",
        "\npair\n",
        "\npair",
        "",
        "pair",
        *(5 * ["own"]),
    ]
    assert collect_by_doc_id(result, "n_removed_lines") == [
        2,
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert (
        collect_by_doc_id(result, "doomed")
        == collect_by_doc_id(result, "digest")
        == 10 * ["extra"]
    )


@JOIN_STRATEGIES
def test_handles_edge_case_texts_long_documents_and_empty_input(spark, limit):
    rows = [(f"menu\n{site}\n" * 30_000, site) for site in "abc"] + [
        (text, "a") for text in EDGE_CASE_TEXTS
    ]
    expected = [f"{site}\n" * 30_000 for site in "abc"] + EDGE_CASE_TEXTS
    assert collect_by_doc_id(cleaned(spark, rows, limit), "text") == expected
    assert cleaned(spark, [], limit).collect() == []


def test_site_counts_are_exact_near_high_threshold(spark):
    site_counts = [100, *range(1_990, 2_010), 9_000]
    docs = table(spark, [(count,) for count in site_counts], "spread int").select(
        F.col("spread").cast("string").alias("text"),
        F.explode(F.sequence(F.lit(1), "spread")).alias("source"),
    )
    actual = sorted(
        find_boilerplate_lines(docs, min_sites=2_000)["sites", "is_exact"].collect()
    )
    assert actual[:-1] == [(count, True) for count in range(2_000, 2_010)]
    assert actual[-1] == (pytest.approx(9_000, rel=0.15), False)


@JOIN_STRATEGIES
def test_removes_only_shared_footer_from_exact_and_near_duplicates(spark, limit):
    # The texts and their edits are synthetic.
    rng = Random(3)
    article = [generate_text(rng, 30) for _ in range(3)]
    near_duplicates = (
        [line if i == n % 3 else f"{line} edit{n}" for i, line in enumerate(article)]
        for n in range(12)
    )
    bodies = ["\n".join(lines) for lines in (*12 * [article], *near_duplicates)]
    bodies += [generate_text(rng, 30) for _ in range(3)]
    rows = [(i, f"{body}\nmenu", f"s{i % 12}") for i, body in enumerate(bodies)]
    docs = table(spark, rows, SCHEMA, "site", "places", "digest")
    template_lines = find_template_lines(docs, min_sites=3, max_broadcast_lines=limit)
    assert collect_by_doc_id(remove_lines(docs, template_lines), "text") == bodies


def test_removes_line_in_three_sources_and_keeps_line_in_two(spark, tmp_path):
    # The texts are synthetic.
    bodies = [
        generate_text(Random(i), 40) + "\nquoted twice" * (i < 2) for i in range(3)
    ]
    rows = [
        (i, f"{body}\nAll rights reserved.", f"s{i}") for i, body in enumerate(bodies)
    ]
    table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_doc_id(cleaned_documents(spark, str(tmp_path)), "text") == bodies


def test_cleaned_documents_match_reference_sql(spark, stored_dir):
    assert_same_rows(
        cleaned_documents(spark, stored_dir),
        run_reference_sql("cleaned_documents", stored_dir),
    )
