"""Line-level deduplication that treats lines found on many distinct sites as boilerplate.

Counting raw occurrences would also flag lines repeated within one document or one large site.
Distinct sites per line are estimated with HyperLogLog sketches, which are partially aggregated
before the shuffle, so even a line that appears on every page costs only a kilobyte per task. Exact
counts are computed only for lines whose estimate is near the threshold.

Site counts alone would also flag every line of a widely copied article, so
:func:`find_template_lines` counts a site only if the line appears alongside original content.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.files import ManagedDirectory
from eventlens.llm.columns import let, unique_column_name
from eventlens.llm.ragged import (
    lists_from_offsets,
    look_up,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from eventlens.session import materialize, create_scratch_folder

_MAX_BROADCAST_LINES = 4_000_000
_TRIM_CHARS = " \t\r"
# Scattered edits change most long lines of a near-duplicate, but rarely their first few words.
_PREFIX_CHARS = 24
_SKETCH_BITS = 10
# Six times the relative standard error of a HyperLogLog sketch of this size.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**_SKETCH_BITS)

_HashFunction = Callable[[Column], Column]


def find_template_lines(
    docs: DataFrame,
    *,
    text_column: str = "text",
    site_column: str = "source",
    min_sites: int = 3,
    max_broadcast_lines: int = _MAX_BROADCAST_LINES,
) -> DataFrame:
    """Find lines that appear on at least ``min_sites`` distinct sites, ignoring copied documents.

    A document is considered an exact or edited copy if over half of its characters are in lines
    whose prefix appears on at least ``min_sites`` sites. Its body is therefore not flagged, but a
    footer it shares with unrelated documents is. For other identical documents, only the
    alphabetically first site is counted. See :func:`find_boilerplate_lines` for how lines and null
    sites are handled, and :func:`remove_lines` for ``max_broadcast_lines``.

    Returns:
        A DataFrame with the same schema as :func:`find_boilerplate_lines`.
    """
    pages = docs.select(text_column, site_column).toDF("text", "site").dropna()

    def hash_candidate_lines(lines: Column) -> Column:
        shared_lines = F.transform("places", lambda pos: lines[pos])
        is_original = 2 * _count_characters(shared_lines) <= _count_characters(lines)
        return F.when(is_original, F.transform(shared_lines, _line_hash))

    candidates = F.when(
        F.array_size("places") > 0, let(_split_lines("text"), hash_candidate_lines)
    )
    with create_scratch_folder(docs.sparkSession, "templates") as scratch_dir:
        common_prefixes = _filter_by_min_sites(
            _hash_site_lines(pages, "text", "site", _prefix_hash),
            min_sites,
            scratch_dir,
        )
        marked = _with_line_positions(
            pages, "text", common_prefixes, _prefix_hash, "places", max_broadcast_lines
        )
        lines = marked.select(
            F.xxhash64("text").alias("digest"), "site", F.explode(candidates)
        )
        lines = lines.groupBy("digest", F.col("col").alias("line_hash"))
        lines = lines.agg(F.xxhash64(F.min("site")).alias("site")).drop("digest")
        return _filter_by_min_sites(materialize(lines, scratch_dir), min_sites)


def find_boilerplate_lines(
    docs: DataFrame,
    *,
    text_column: str = "text",
    site_column: str = "source",
    min_sites: int = 10,
) -> DataFrame:
    """Find lines that appear on at least ``min_sites`` distinct sites, counting copied documents.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Blank lines, null sites and repeats within a site are ignored.

    Returns:
        A DataFrame with ``line_hash``, ``sites`` and ``is_exact`` (false if ``sites`` is estimated).
    """
    return _filter_by_min_sites(
        _hash_site_lines(docs, text_column, site_column, _line_hash), min_sites
    )


def remove_lines(
    docs: DataFrame,
    boilerplate: DataFrame,
    *,
    text_column: str = "text",
    max_broadcast_lines: int = _MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove the lines listed in ``boilerplate`` from each document and add ``n_removed_lines``.

    Other lines are unchanged. All rows are preserved, including duplicates and rows with no site.
    Null text stays null, and text with all its lines removed becomes empty. An existing
    ``n_removed_lines`` column is replaced. Empty input produces empty output.

    Args:
        max_broadcast_lines: Maximum number of hashes (eight bytes each) to broadcast, which avoids
            shuffling the documents. Above this limit a join is used, with the same result.
    """
    positions_column = unique_column_name(docs, "doomed")
    marked = _with_line_positions(
        docs,
        text_column,
        boilerplate,
        _line_hash,
        positions_column,
        max_broadcast_lines,
    )

    def drop_marked_lines(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions_column
        )
        return F.array_join(
            F.transform(retained_positions, lambda pos: lines[pos]), "\n"
        )

    n_removed = F.zeroifnull(F.array_size(positions_column)).cast("long")
    cleaned = F.when(n_removed > 0, let(_split_lines(text_column), drop_marked_lines))
    updates = {
        text_column: cleaned.otherwise(F.col(text_column)),
        "n_removed_lines": n_removed,
    }
    return marked.withColumns(updates).drop(positions_column)


def _hash_site_lines(
    docs: DataFrame, text_column: str, site_column: str, hash_fn: _HashFunction
) -> DataFrame:
    site_hash = F.xxhash64(site_column).alias("site")
    lines = docs.filter(F.col(site_column).isNotNull())
    lines = lines.select(site_hash, F.explode(_split_lines(text_column)).alias("line"))
    return lines.select("site", hash_fn(F.col("line")).alias("line_hash")).dropna()


def _filter_by_min_sites(
    lines: DataFrame, min_sites: int, output_dir: ManagedDirectory | None = None
) -> DataFrame:
    """Return each ``line_hash`` that has at least ``min_sites`` distinct ``site`` values."""
    if min_sites < 2:
        raise ValueError(f"Boilerplate takes at least two sites, got {min_sites}.")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS)).alias(
        "sites"
    )
    n_sites = F.col("sites")
    margin = 1 + _SKETCH_ERROR_MARGIN * min_sites
    with create_scratch_folder(lines.sparkSession, "boilerplate") as scratch_dir:
        approx_counts = (
            lines.groupBy("line_hash")
            .agg(estimate)
            .filter(n_sites >= min_sites - margin)
        )
        approx_counts = materialize(approx_counts, scratch_dir)
        is_above_margin = n_sites > min_sites + margin
        borderline = lines.distinct().join(
            approx_counts.filter(~is_above_margin), "line_hash", "left_semi"
        )
        exact_counts = borderline.groupBy("line_hash").agg(F.count("*").alias("sites"))
        exact_counts = exact_counts.filter(n_sites >= min_sites).withColumn(
            "is_exact", F.lit(True)
        )
        return materialize(
            exact_counts.union(
                approx_counts.filter(is_above_margin).select("*", F.lit(False))
            ),
            output_dir,
        )


def _with_line_positions(
    docs: DataFrame,
    text_column: str,
    lookup_df: DataFrame,
    hash_fn: _HashFunction,
    output_column: str,
    max_broadcast_lines: int,
) -> DataFrame:
    """Add the positions of each document's lines whose hashes are in ``lookup_df``.

    Broadcasts up to ``max_broadcast_lines`` hashes and falls back to a join above that.
    """
    hashes = lookup_df.select("line_hash")
    if hashes.count() <= max_broadcast_lines:
        return docs.withColumn(
            output_column, _find_positions_by_broadcast(text_column, hashes, hash_fn)
        )
    return _find_positions_by_join(docs, text_column, hashes, hash_fn, output_column)


def _find_positions_by_broadcast(
    text_column: str, hashes: DataFrame, hash_fn: _HashFunction
) -> Column:
    """Find matching line positions by binary search in a task-local copy of ``hashes``."""
    sorted_hashes = np.sort(hashes.toArrow()["line_hash"].to_numpy())

    @F.arrow_udf("array<int>")
    def find_positions(line_hashes: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            line_hashes.value_lengths().fill_null(0).to_numpy()
        )
        flat_hashes = line_hashes.flatten()
        is_match = look_up(
            sorted_hashes,
            np.ones(len(sorted_hashes), bool),
            flat_hashes.fill_null(0).to_numpy(),
            False,
        )
        match_indices = np.flatnonzero(is_match & np.asarray(flat_hashes.is_valid()))
        positions = (
            match_indices - offsets[offsets_to_segment_ids(offsets)[match_indices]]
        )
        return lists_from_offsets(
            positions.astype(np.int32), np.searchsorted(match_indices, offsets)
        )

    # Wrapping the UDF in explode stops Spark from duplicating it in each filter on the cleaned text.
    return F.explode(
        F.array(find_positions(F.transform(_split_lines(text_column), hash_fn)))
    )


def _find_positions_by_join(
    docs: DataFrame,
    text_column: str,
    hashes: DataFrame,
    hash_fn: _HashFunction,
    output_column: str,
) -> DataFrame:
    """Add matching line positions to ``docs`` using a join, aggregated once per distinct text."""
    join_key = unique_column_name(docs, "digest")
    docs = docs.withColumn(join_key, F.unhex(F.md5(text_column)))
    lines = docs.select(
        join_key, F.posexplode(_split_lines(text_column)).alias("place", "line")
    )
    lines = lines.select(join_key, "place", hash_fn(F.col("line")).alias("line_hash"))
    matches = lines.join(hashes, "line_hash", "left_semi")
    # Materialize so that Spark can apply skew join optimization to heavily duplicated texts.
    matches = materialize(
        matches.groupBy(join_key).agg(F.collect_set("place").alias(output_column))
    )
    return docs.join(matches, join_key, "left").drop(join_key)


def _split_lines(text_column: str) -> Column:
    return F.split(text_column, "\n")


def _count_characters(lines: Column) -> Column:
    return F.length(F.array_join(lines, ""))


def _line_hash(line: Column) -> Column:
    content = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(content != "", F.xxhash64(content))


def _prefix_hash(line: Column) -> Column:
    return _line_hash(F.substring(F.ltrim(line, F.lit(_TRIM_CHARS)), 1, _PREFIX_CHARS))
