"""A classifier, trained on labelled accounts, that separates brute force from benign failures.

Failures caused by typos or stale credentials come from IPs that the owner also logs in from.
Brute-force attempts come from several unknown IPs, in short bursts.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.files import HadoopFileSystem
from eventlens.functions.nulls import all_not_null
from eventlens.functions.numbers import floor_to
from eventlens.functions.times import MINUTE_S
from eventlens.operators.learning import LinearModel, area_under_roc, fit_logistic
from eventlens.plans.logins.alerts import LOGINS_TABLE, is_failure, is_success
from eventlens.session import cached, materialize, create_scratch_folder
from eventlens.sinks import SnapshotTable
from eventlens.sources import FileSource, read_table, schemas

_log = logging.getLogger(__name__)

_COUNT_COLUMNS = (
    "failures",
    "successes",
    "strange_failures",
    "strange_addresses",
    "peak_failures",
)
_FEATURES = [f"log_{name}" for name in _COUNT_COLUMNS]


def build_account_features(logins: DataFrame) -> DataFrame:
    """Return one row per user, with ``failures`` and the model's features."""
    outcomes = {"failures": is_failure(), "successes": is_success()}
    per_minute = (
        logins.filter(all_not_null("user_id"))
        .groupBy("user_id", "ip", floor_to(F.col("epoch_s"), MINUTE_S))
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
        )
    )
    totals = [F.sum(name).alias(name) for name in outcomes]
    per_ip = per_minute.groupBy("user_id", "ip").agg(
        *totals, F.max("failures").alias("peak")
    )
    is_unknown_ip = (F.col("successes") == 0) & (F.col("failures") > 0)
    per_user = per_ip.groupBy("user_id").agg(
        *totals,
        F.sum(F.when(is_unknown_ip, F.col("failures")).otherwise(0)).alias(
            "strange_failures"
        ),
        F.count_if(is_unknown_ip).alias("strange_addresses"),
        F.max("peak").alias("peak_failures"),
    )
    features = (
        F.log1p(count_col).alias(name)
        for count_col, name in zip(_COUNT_COLUMNS, _FEATURES)
    )
    return per_user.select("user_id", "failures", *features)


def train_account_model(accounts: DataFrame, labels: DataFrame, model_dir: str) -> None:
    """Fit the model on the training set and evaluate it on the holdout set.

    Writes the model to ``model.json`` and its metrics to ``quality.json`` in ``model_dir``, which
    must be new or empty.
    """
    fs = HadoopFileSystem(accounts.sparkSession)
    if fs.names_in(model_dir):
        raise ValueError(
            f"{model_dir} is not empty. Give each training a folder of its own."
        )
    with cached(
        accounts.join(labels.filter(all_not_null("attacked")), "user_id")
    ) as labelled:
        model = fit_logistic(labelled.filter(~F.col("held_out")), _FEATURES, "attacked")
        auc = area_under_roc(
            labelled.filter("held_out"), model.prediction(), "attacked"
        )
    fs.write_once(f"{model_dir}/quality.json", json.dumps({"held_out_auc": auc}))
    fs.write_once(f"{model_dir}/model.json", model.to_json())
    _log.info(
        "Saved the model to %s. Its held-out area under the ROC curve: %s",
        model_dir,
        auc,
    )


def score_accounts(accounts: DataFrame, model_dir: str) -> DataFrame:
    """Score accounts with a saved model, returning ``user_id, failures, attack_score``."""
    model = LinearModel.from_json(
        HadoopFileSystem(accounts.sparkSession).read_text(f"{model_dir}/model.json")
    )
    return accounts.select(
        "user_id", "failures", model.prediction().alias("attack_score")
    )


def run_account_training(
    spark: SparkSession, source: FileSource, label_source: FileSource, output: str
) -> None:
    """Train the attacked-account classifier on login events and labels, and save the model."""
    accounts = build_account_features(source.table(spark, schemas.LOGIN_EVENTS))
    train_account_model(
        accounts, label_source.table(spark, schemas.ACCOUNT_REVIEWS), output
    )


def run_account_scoring(
    spark: SparkSession, source: FileSource, output: str, *, model_dir: str
) -> None:
    """Score every account in the login events with a saved model, and store the scores."""
    accounts = build_account_features(source.table(spark, schemas.LOGIN_EVENTS))
    SnapshotTable(spark, output).replace(score_accounts(accounts, model_dir))


def attacked_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled accounts, then predict the attack probability for every account."""
    accounts = materialize(
        build_account_features(read_table(spark, data_dir, LOGINS_TABLE))
    )
    model_dir = create_scratch_folder(spark, "account-model").path
    train_account_model(
        accounts, read_table(spark, data_dir, "account_reviews"), model_dir
    )
    return score_accounts(accounts, model_dir)
