"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch each text with HyperMinHash and deduplicate texts with identical shingle sets.
2. Split the registers into LSH bands and compare the sketches of texts that share a band. Texts
   whose estimated similarity is not clearly below the threshold form candidate clusters.
3. Verify the candidates in each cluster on their full shingle sets, keeping only verified edges.

Steps 2 and 3 record spanning edges rather than all pairs; see :mod:`eventlens.llm.linking`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.files import ManagedDirectory
from eventlens.llm.batches import Columns, map_batches, with_text_columns
from eventlens.llm.columns import text_or_empty, unique_column_name
from eventlens.llm.components import components
from eventlens.llm.hyperminhash import BUCKETS, SKETCH_BYTES, JaccardEstimator, sketch
from eventlens.llm.linking import Compare, link_similar
from eventlens.llm.ragged import strings_to_buffers, offsets_to_segment_ids
from eventlens.llm.shingles import JaccardMatcher, shingle_sets
from eventlens.session import materialize, create_scratch_folder

# Maximum probability that a pair exactly at the threshold shares no band.
_LSH_FALSE_NEGATIVE_RATE = 1e-5
# Number of standard errors by which an estimate may fall below the threshold.
_ESTIMATE_MARGIN = 5
# A text adds one unit of block weight per this many shingles, which bounds task memory.
_SHINGLES_PER_WEIGHT_UNIT = 2048
_SKETCHES_PER_WEIGHT_UNIT = 4


def near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 256,
) -> DataFrame:
    """Group whole texts into connected components, linked by similarity of at least ``threshold``.

    Null texts, texts without words and rows with a null id match nothing and are kept. Rows with
    the same id count as one document, which can match through any of their texts. Other columns are
    ignored, and empty input produces empty output.

    Args:
        id_column: Name of an integer id column.
        block_size: Approximate number of texts per block when splitting a large group. It controls
            how work is distributed and does not affect the result.

    Returns:
        For each input row, ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its group)
        and ``kept`` (whether that is its own id). A row with a null id has a null ``component_id``.
    """
    if shingle_words < 1 or block_size < 1 or not 0.1 <= threshold <= 1:
        raise ValueError("Sizes must be positive, and the threshold between 0.1 and 1.")
    node = F.col(id_column).cast("long").alias("node")
    texts = docs.select(node, text_or_empty(text_column).alias("text"))
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with create_scratch_folder(docs.sparkSession, "near-duplicates") as folder:
        search = _NearDuplicateSearch(
            shingle_words, exact_threshold, block_size, folder
        )
        sketches = materialize(_compute_sketches(texts, shingle_words), folder)
        comparable = sketches.filter("node IS NOT NULL AND n_shingles > 0")
        distinct_sets = comparable.groupBy("digest", "n_shingles", "sketch").agg(
            F.min("node").alias("node")
        )
        distinct_sets = materialize(distinct_sets, folder)
        exact_matches = comparable.select("digest", "node").join(
            distinct_sets.select("digest", "node"), "digest"
        )

        clusters = components(search.suspect_links(distinct_sets, texts), folder)
        sizes = distinct_sets.groupBy("node").agg(
            F.sum("n_shingles").alias("n_shingles")
        )
        candidates = texts.join(clusters, "node").join(sizes, "node").distinct()
        verified_edges = search.confirmed_links(materialize(candidates, folder))

        groups = components(verified_edges.union(exact_matches.drop("digest")), folder)
        component = F.coalesce("component", "node")
        result = sketches.join(groups, "node", "left").select(
            F.col("node").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("node")).alias("kept"),
        )
        return materialize(result)


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicates` with all columns, deduplicated by id."""
    groups = near_duplicates(docs, id_column=id_column, **options)
    duplicate_ids = groups.filter(~F.col("kept")).select(
        F.col("doc_id").alias(id_column)
    )
    has_id = F.col(id_column).isNotNull()
    rank_column = unique_column_name(docs, "repeat")
    id_window = Window.partitionBy(id_column).orderBy(
        F.xxhash64(options.get("text_column", "text"))
    )
    deduped = docs.filter(has_id).join(duplicate_ids, id_column, "left_anti")
    deduped = deduped.withColumn(rank_column, F.row_number().over(id_window)).filter(
        F.col(rank_column) == 1
    )
    return docs.filter(~has_id).unionByName(deduped.drop(rank_column))


def band_length(threshold: float) -> int:
    """Return the most registers per band that meet the false negative target at ``threshold``."""
    lengths = range(1, BUCKETS + 1)
    return max(
        n
        for n in lengths
        if (1 - threshold**n) ** (BUCKETS // n) <= _LSH_FALSE_NEGATIVE_RATE
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        hashes, offsets = shingle_sets(batch, shingle_words)
        digests = [
            xxhash.xxh3_128_digest(part) for part in np.split(hashes, offsets[1:-1])
        ]
        sketches = [row.tobytes() for row in sketch(hashes, offsets)]
        return np.diff(offsets), pa.array(digests), pa.array(sketches)

    schema = "n_shingles long, digest binary, sketch binary"
    return with_text_columns(texts, "text", schema, sketch_batch).drop("text")


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Candidate generation and verification passes, with shared settings and scratch folder."""

    shingle_words: int
    threshold: Fraction
    block_size: int
    folder: ManagedDirectory

    def suspect_links(self, distinct_sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Link sets that share a band and whose Jaccard estimate is near or above the threshold."""
        threshold = float(self.threshold)
        cutoff = threshold - _ESTIMATE_MARGIN * math.sqrt(
            threshold * (1 - threshold) / BUCKETS
        )

        def make_sketch_comparator(batch: pa.RecordBatch) -> Compare:
            sketches = strings_to_buffers(batch["sketch"].cast(pa.binary()))[0].reshape(
                -1, SKETCH_BYTES
            )
            estimator = JaccardEstimator(sketches, batch["n_shingles"].to_numpy())
            return lambda left, right: estimator.jaccard(left, right) >= cutoff

        set_size = F.col("n_shingles")
        band_size = band_length(threshold)
        # Skip sets too small to match: the most similar distinct set has one extra shingle.
        distinct_sets = distinct_sets.filter(self._reaches(set_size, set_size + 1))
        band_starts = F.explode(
            F.lit(list(range(1, BUCKETS - band_size + 2, band_size)))
        ).alias("start")
        band_hash = F.xxhash64(
            "start", F.substring("sketch", F.col("start"), band_size)
        )
        members = distinct_sets.select("node", "sketch", band_starts)
        return link_similar(
            members.select(band_hash.alias("group"), "node", F.lit(1).alias("weight")),
            distinct_sets.select("node", "n_shingles", "sketch"),
            make_sketch_comparator,
            partial(self._without_loners, texts=texts),
            block_weight=_SKETCHES_PER_WEIGHT_UNIT * self.block_size,
            folder=self.folder,
        )

    def confirmed_links(self, candidates: DataFrame) -> DataFrame:
        """Link candidates in each ``component`` whose exact similarity meets the threshold."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def make_exact_comparator(batch: pa.RecordBatch) -> Compare:
            hashes, offsets = shingle_sets(
                batch["text"].cast(pa.string()), shingle_words
            )
            return JaccardMatcher(hashes, offsets, batch["cell"].to_numpy(), threshold)

        weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT).alias("weight")
        texts = candidates.select("node", "text")
        return link_similar(
            candidates.select(F.col("component").alias("group"), "node", weight),
            texts,
            make_exact_comparator,
            partial(self._without_loners, texts=texts),
            block_weight=self.block_size,
            folder=self.folder,
        )

    def _without_loners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members that have too many unshared shingles to match any other member.

        This shrinks large groups that only share a common passage, in linear time. Shingles unique
        to one member never count toward an intersection, but count toward every union with it.
        """
        shingle_words = self.shingle_words

        def explode_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
            hashes, offsets = shingle_sets(
                batch["text"].cast(pa.string()), shingle_words
            )
            row_indices = offsets_to_segment_ids(offsets)
            yield hashes.view(np.int64), batch["row"].take(row_indices), np.diff(
                offsets
            )[row_indices]

        member_texts = texts.join(members, "node", "left_semi")
        member_texts = materialize(
            member_texts.withColumn("row", F.monotonically_increasing_id()), self.folder
        )
        shingles = map_batches(
            member_texts, "shingle long, row long, size long", explode_shingles
        )
        frequencies = shingles.groupBy("shingle").agg(
            F.count("*"), F.min("row"), F.min("size")
        )
        unshared = frequencies.toDF("shingle", "holders", "row", "size").filter(
            "holders = 1"
        )
        unshared_counts = member_texts.join(
            unshared.groupBy("row", "size").count(), "row", "left"
        )
        num_unshared = F.zeroifnull("count")
        num_shared = F.col("size") - F.col("count")
        bounds = unshared_counts.groupBy("node").agg(
            F.min(num_unshared).alias("own"), F.max(num_shared).alias("shared")
        )

        bounds = materialize(members.join(bounds, "node"), self.folder)
        min_unshared = materialize(
            bounds.groupBy("group").agg(F.min("own").alias("fewest")), self.folder
        )
        can_match = self._reaches(F.col("shared"), F.expr("shared + own + fewest"))
        return bounds.join(min_unshared, "group").filter(can_match | F.expr("own = 0"))[
            members.columns
        ]

    def _reaches(self, intersection: Column, union: Column) -> Column:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
