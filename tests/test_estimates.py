"""Check that approximate queries stay within their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.operators.sketches import sliding_distinct_estimate
from eventlens.operators.windows import Sliding
from eventlens.plans.orders.payments import approx_payment_delays
from eventlens.plans.shop.rankings import approx_unique_viewers
from eventlens.plans.traffic.late_lines import approx_log_lateness
from eventlens.plans.traffic.live import approx_hot_urls
from eventlens.plans.words.counts import approx_frequent_words, start_frequent_words
from tests.brute_force import is_quantile
from tests.feeds import log_line
from tests.support import run_reference_sql, numbered, sorted_rows, write_feeds


@pytest.fixture(params=["stored_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_unique_viewers(spark, data_dir):
    estimated = sorted_rows(approx_unique_viewers(spark, data_dir))
    exact = sorted_rows(run_reference_sql("exact_unique_viewers", data_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, viewers), (*_, true_viewers) in zip(estimated, exact):
        assert viewers >= 1
        assert abs(viewers - true_viewers) <= max(2, 0.05 * true_viewers)


def test_sliding_distinct_estimate_with_large_overlapping_sets(spark):
    row_id = F.col("id")
    # Second s contains the members in the range [10,000 * s, 10,000 * (s + 3)).
    events = spark.range(600_000).select(
        (row_id % 20).alias("epoch_s"),
        (row_id % 20 * 10_000 + F.floor(row_id / 20)).alias("member"),
    )
    for row in sliding_distinct_estimate(events, [], Sliding(4, 1), "member").collect():
        assert row.members == pytest.approx(row.events / 3 + 20_000, rel=0.05)


def check_hot_urls(spark, data_dir):
    true_counts = defaultdict(dict)
    rankings = defaultdict(list)
    for url, end_s, requests in sorted_rows(
        run_reference_sql("url_window_counts", data_dir)
    ):
        true_counts[end_s][url] = requests
    for end_s, rank, url, estimate, window_requests in sorted_rows(
        approx_hot_urls(spark, data_dir)
    ):
        assert window_requests == sum(true_counts[end_s].values())
        assert abs(estimate - true_counts[end_s][url]) <= window_requests // 100
        rankings[end_s].append((-estimate, url))
        assert rank == len(rankings[end_s])
    for end_s, counts in true_counts.items():
        urls = {url for _, url in rankings[end_s]}
        assert len(urls) == len(rankings[end_s]) == min(5, len(counts))
        assert rankings[end_s] == sorted(rankings[end_s])
        max_unranked_count = max(
            (count for url, count in counts.items() if url not in urls), default=0
        )
        assert max_unranked_count - min(map(counts.get, urls)) <= 2 * (
            sum(counts.values()) // 100
        )


def test_hot_urls(spark, data_dir):
    check_hot_urls(spark, data_dir)


def test_hot_urls_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    crawl_lines = [log_line(1_000 + i // 500, f"/page/{i}") for i in range(20_000)]
    hot_lines = [log_line(1_030, f"/hot/{i % 2}") for i in range(900)]
    check_hot_urls(
        spark,
        write_feeds(tmp_path, {"access_log_lines": numbered(crawl_lines + hot_lines)}),
    )


def check_frequent_words(result, true_counts):
    total = sum(true_counts.values())
    estimates = {
        word: (estimate, tokens) for word, estimate, tokens in sorted_rows(result)
    }
    assert set(estimates) >= {
        word for word, count in true_counts.items() if 1000 * count >= total
    }
    for word, (estimate, tokens) in estimates.items():
        assert tokens == total
        assert true_counts[word] >= 0.0005 * total
        assert abs(estimate - true_counts[word]) <= 0.0005 * total


def test_frequent_words(spark, data_dir):
    true_counts = dict(sorted_rows(run_reference_sql("word_count_job", data_dir)))
    check_frequent_words(approx_frequent_words(spark, data_dir), true_counts)


def test_frequent_words_error_bound_holds_across_restart_with_large_vocabulary(
    deliveries,
):
    true_counts = Counter()
    for batch in range(2):
        lines = [f"rare{batch}-{i} common{i % (i % 900 + 1)}" for i in range(50_000)]
        true_counts.update(word for line in lines for word in line.split())
        run = deliveries.run()
        start_frequent_words(run, deliveries.send("text_lines", *lines))
        check_frequent_words(run.snapshot_table("frequent_words").read(), true_counts)


def test_payment_delays(spark, data_dir):
    delays = defaultdict(list)
    for _, create_s, pay_s in sorted_rows(
        run_reference_sql("first_payments", data_dir)
    ):
        if pay_s is not None:
            delays[create_s // 86_400 * 86_400].append(pay_s - create_s)
    result = sorted_rows(approx_payment_delays(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (day, len(values)) for day, values in delays.items()
    )
    for day, _, *estimates in result:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert is_quantile(estimate, delays[day], quantile, 0.005)


def test_log_lateness(spark, data_dir):
    lags = defaultdict(list)
    for row in run_reference_sql("lagged_requests", data_dir).to_pylist():
        lags[row["epoch_s"] // 3_600 * 3_600 + 3_600].append(row["lag_s"])
    result = sorted_rows(approx_log_lateness(spark, data_dir))
    exact = sorted((end_s, len(values), max(values)) for end_s, values in lags.items())
    assert [stats[:3] for stats in result] == exact
    for end_s, _, _, p90_s, p99_s in result:
        assert p90_s <= p99_s
        assert is_quantile(p90_s, lags[end_s], 0.9, 0.002)
        assert is_quantile(p99_s, lags[end_s], 0.99, 0.002)
