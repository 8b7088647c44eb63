"""Check attack clusters and navigation PageRank against brute-force implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.graphs import connected_components, page_rank
from eventlens.plans.logins.incidents import find_attack_clusters, login_attack_clusters
from eventlens.plans.traffic.navigation import url_navigation_rank
from tests import brute_force
from tests.support import assert_same_rows, run_reference_sql


def test_connected_components_on_long_chain_star_and_disjoint_pairs(spark):
    nodes = Random(1).sample(range(-500, 500), 400)
    chain = list(zip(nodes[:199], nodes[1:200]))
    star = [(nodes[200], leaf) for leaf in nodes[201:300]]
    edges = [*chain, *star, *star, *zip(nodes[300::2], nodes[301::2])]
    labels = connected_components(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT")
    )
    components = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(members) for _, members in components} == brute_force.components(
        edges
    )
    assert labels.count() == len(nodes)


def test_null_or_empty_ips_do_not_link_users(spark):
    alerts = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (4, "a"),
        (5, "a"),
        (5, "b"),
        (6, "A"),
    ]
    clusters = find_attack_clusters(
        spark.createDataFrame(alerts, "user_id BIGINT, ip STRING")
    )
    singletons = [(user, user, 1, 0) for user in (1, 2, 3)]
    assert_same_rows(clusters, [*singletons, (4, 4, 2, 2), (5, 4, 2, 2), (6, 6, 1, 1)])


def test_attack_clusters_match_brute_force(spark, stored_dir):
    alerts = run_reference_sql("login_alerts", stored_dir).to_pylist()
    edges = {(alert["user_id"], alert["ip"] or alert["user_id"]) for alert in alerts}
    expected = []
    for component in brute_force.components(edges):
        users = [node for node in component if isinstance(node, int)]
        expected += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        ]
    assert_same_rows(login_attack_clusters(spark, stored_dir), expected)


def test_navigation_rank_matches_stationary_distribution(spark, odd_dir):
    requests = Counter()
    transitions = Counter()
    last_visit = defaultdict(lambda: (None, float("-inf")))
    rows = run_reference_sql("requests", odd_dir).sort_by(
        [("epoch_s", "ascending"), ("seq", "ascending")]
    )
    for row in rows.to_pylist():
        page = row["url"].partition("?")[0]
        if page.startswith("/static/"):
            continue
        previous_page, previous_s = last_visit[row["ip"]]
        if row["epoch_s"] - previous_s < 900 and previous_page != page:
            transitions[previous_page, page] += 1
        requests[page] += 1
        last_visit[row["ip"]] = page, row["epoch_s"]
    scores = brute_force.stationary_distribution(list(requests), transitions)
    expected = [(page, requests[page], score) for page, score in scores.items()]
    assert_same_rows(url_navigation_rank(spark, odd_dir), expected)


def test_page_rank_with_split_hub_dangling_nodes_and_isolated_node(spark):
    weights = {(0, leaf): leaf for leaf in range(1, 20)} | {
        (1, 2): 1,
        (2, 1): 3,
        (3, 0): 1,
    }
    edges = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source BIGINT, target BIGINT, weight BIGINT",
    )
    scores = page_rank(
        spark.range(21).toDF("node"), edges, damping=0.5, edges_per_task=4
    )
    expected = brute_force.stationary_distribution(range(21), weights, damping=0.5)
    assert dict(scores.collect()) == pytest.approx(expected, rel=1e-9)
