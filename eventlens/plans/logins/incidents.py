"""Batch analysis of stored logins: incidents, attack campaigns and detection rule comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import is_non_empty
from eventlens.operators.failures import (
    consecutive_failures,
    failure_bursts,
    failure_runs,
)
from eventlens.operators.graphs import connected_components
from eventlens.operators.histories import ARRIVAL_ORDER
from eventlens.plans.logins.alerts import (
    USER_KEY,
    WITHIN_S,
    find_alerts,
    is_failure,
    read_logins,
)
from eventlens.session import materialize


def login_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one incident per run of rapid consecutive failures, instead of overlapping alerts."""
    failures = failure_runs(
        read_logins(spark, data_dir), USER_KEY, is_failure(), WITHIN_S
    )
    runs = failures.groupBy("first_seq", *USER_KEY).agg(
        F.min("epoch_s").alias("first_fail_s"),
        F.max("epoch_s").alias("last_fail_s"),
        F.count("*").alias("failures"),
        F.count_distinct(F.nullif("ip", F.lit(""))).alias("distinct_ips"),
    )
    return runs.filter(F.col("failures") >= 2)


def login_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-user alert counts across the burst, consecutive and pattern rules."""
    rule_args = (read_logins(spark, data_dir), USER_KEY, is_failure(), WITHIN_S)
    alerts_by_rule = {
        "burst_alerts": failure_bursts(*rule_args),
        "arrival_alerts": consecutive_failures(*rule_args, order=ARRIVAL_ORDER),
        "pattern_alerts": consecutive_failures(*rule_args),
    }
    tagged_alerts = (
        df.select(*USER_KEY, F.lit(name).alias("rule"))
        for name, df in alerts_by_rule.items()
    )
    counts = (F.count_if(F.col("rule") == name).alias(name) for name in alerts_by_rule)
    return reduce(DataFrame.unionByName, tagged_alerts).groupBy(*USER_KEY).agg(*counts)


def find_attack_clusters(alerts: DataFrame) -> DataFrame:
    """Group users with alerts into connected components, linking users that share an IP.

    Returns:
        ``user_id, cluster_id, cluster_users, cluster_ips``. A cluster's ID is its minimum user ID.
    """
    user_ips = materialize(alerts.select("user_id", "ip").distinct())
    # Represent each IP by its minimum user ID, so each user of that IP needs only one edge.
    ip_targets = user_ips.filter(is_non_empty(F.col("ip"))).groupBy("ip")
    ip_targets = materialize(ip_targets.agg(F.min("user_id").alias("target")))
    edges = user_ips.join(ip_targets, "ip").select(
        F.col("user_id").alias("source"), "target"
    )

    ip_counts = ip_targets.select(F.col("target").alias("node"), F.lit(1).alias("ips"))
    users = user_ips.select(
        F.col("user_id").alias("node"), F.lit(0).alias("ips")
    ).unionByName(ip_counts)
    members = materialize(
        users.groupBy("node")
        .agg(F.sum("ips").alias("ips"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_users"),
        F.sum("ips").alias("cluster_ips"),
    )
    # Materialize so Spark can split the skewed join when one cluster contains most users.
    return members.join(materialize(clusters), "component").select(
        F.col("node").alias("user_id"), "cluster_id", "cluster_users", "cluster_ips"
    )


def login_attack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts with login alerts into attack campaigns based on shared IPs."""
    return find_attack_clusters(find_alerts(read_logins(spark, data_dir)))
