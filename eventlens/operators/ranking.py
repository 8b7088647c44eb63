"""Top-N rankings per window, as a table or as text reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import format_utc
from eventlens.operators.windows import WINDOW_END

RANK = "rank_no"
DEFAULT_RANKS = 5

_SALTS = 32

# Report template: a separator line above and below, and a heading that reads "time" in Chinese.
_SEPARATOR_LINE = "=" * 36 + "\n"
_HEADING = "时间: %s.0\n"


def top_n(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column | str],
    ranks: int,
) -> DataFrame:
    """Return the first ``ranks`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so large groups are not fully shuffled.
    """
    if ranks < 1:
        raise ValueError(f"The number of ranks must be positive, got {ranks}.")
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
    return df.withColumn(RANK, rank).filter(F.col(RANK) <= ranks)


def rank_windows(
    windows: DataFrame,
    key: str,
    score: str,
    ranks: int = DEFAULT_RANKS,
    *,
    lowest: bool = False,
) -> DataFrame:
    """Return each window's keys with the highest, or ``lowest``, score. Ties sort by ascending key."""
    order = [F.asc(score) if lowest else F.desc(score), F.asc(key)]
    other_columns = [name for name in windows.columns if name not in (WINDOW_END, key)]
    return top_n(windows, [WINDOW_END], order, ranks).select(
        WINDOW_END, RANK, key, *other_columns
    )


def with_rank(
    targets: DataFrame, population: DataFrame, key: str, score: str, rank_column: str
) -> DataFrame:
    """Add each target row's rank by ``score`` within the same window of ``population``.

    A rank is one plus the number of higher-ranked keys, which avoids sorting the population.
    ``targets`` should have a few distinct rows per window. They are replicated once per salt to
    distribute a large window across several tasks.
    """
    # Use a bitmask: Spark treats modulo as nullable, and the null check would prevent scan reuse.
    salt = F.hash(key).bitwiseAND(_SALTS - 1).alias("_salt")
    salted_scores = population.select(
        WINDOW_END, salt, F.col(key).alias("_key"), F.col(score).alias("_score")
    )
    wins_tie = (F.col("_score") == F.col(score)) & (F.col("_key") < F.col(key))
    num_higher_ranked = F.count_if((F.col("_score") > F.col(score)) | wins_tie)
    return (
        targets.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        .join(salted_scores, [WINDOW_END, "_salt"], "left")
        .groupBy(*targets.columns)
        .agg((num_higher_ranked + 1).cast("int").alias(rank_column))
    )


@dataclass(frozen=True)
class ReportLayout:
    """The layout of a ranking report. ``entry`` is a format string for the rank, key and score."""

    key: str
    score: str
    entry: str
    preamble: str = ""


def ranking_reports(
    windows: DataFrame, layout: ReportLayout, ranks: int = DEFAULT_RANKS
) -> DataFrame:
    """Format each window's ranking as a text report, returning ``window_end_s, report``."""
    ranking = rank_windows(windows, layout.key, layout.score, ranks)
    text = F.format_string(f"{layout.entry}\n", RANK, layout.key, layout.score)
    entries = F.sort_array(F.collect_list(F.struct(RANK, text.alias("text"))))
    report = F.concat(
        F.lit(layout.preamble + _SEPARATOR_LINE),
        F.format_string(_HEADING, format_utc(F.col(WINDOW_END))),
        F.array_join(entries["text"], ""),
        F.lit(_SEPARATOR_LINE),
    )
    return ranking.groupBy(WINDOW_END).agg(report.alias("report"))
