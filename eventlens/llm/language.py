"""Language identification by the lowest cross-entropy among Kneser-Ney character models.

There is always a best-scoring model, even for noise or an unknown language. To reject such
outliers, the best cross-entropy is compared with that of held-out texts in the predicted language,
and texts with a much higher value are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.batches import Columns, map_batches, with_text_columns
from eventlens.llm.characters import character_table, code_points
from eventlens.llm.columns import text_or_empty
from eventlens.llm.kneser_ney import (
    CharacterModel,
    character_hashes,
    compute_discounted_probabilities,
    extract_ngrams,
)
from eventlens.llm.ragged import reduce_segments
from eventlens.session import materialize, create_scratch_folder

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_TIE_BREAK_BUCKETS = 256
# A pseudo-observation this many bits from the mean widens the variance of small calibration sets.
_PRIOR_DEVIATION = 1.5
# Approximate per-character standard deviation in bits, which does not average out in short texts.
_CHARACTER_DEVIATION = 2.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with the mean and standard deviation of their held-out cross-entropy."""

    models: Mapping[str, CharacterModel]
    usual_bits: Mapping[str, tuple[float, float]]
    hashes: np.ndarray = field(repr=False)
    is_letter: np.ndarray = field(repr=False)

    def identify(self, texts: pa.Array) -> Columns:
        """Return the predicted language, cross-entropy and score for each text."""
        ngrams, offsets = extract_ngrams(texts, self.hashes)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        lengths = np.maximum(np.diff(offsets), 1)
        bits = np.full((1 + len(self.models), len(texts)), np.inf)
        for row, model in zip(bits[1:], self.models.values()):
            row[:] = (
                reduce_segments(np.add, model.bits(unique_ngrams)[indices], offsets)
                / lengths
            )
        codepoints, text_offsets = code_points(texts)
        bits[
            :, ~reduce_segments(np.logical_or, self.is_letter[codepoints], text_offsets)
        ] = np.inf

        langs = [UNDETERMINED, *self.models]
        best_index = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        stats = [
            (0.0, 1.0),
            *(self.usual_bits.get(lang, (0.0, np.inf)) for lang in self.models),
        ]
        mean, stddev = np.array(stats)[best_index].T
        stddev = np.sqrt(stddev**2 + _CHARACTER_DEVIATION**2 / lengths)
        score = 1 / (1 + np.maximum((min_bits - mean) / stddev, 0) ** 2)
        return (
            pa.array(langs).take(best_index),
            pa.array(min_bits, mask=best_index == 0),
            score,
        )


def fit_languages(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    max_grams: int = 1_000_000,
) -> LanguageIdentifier:
    """Fit a language identifier on the full text of every labelled row, including duplicates.

    For calibration, a 10% holdout is scored by models trained on the other 90%. The returned
    models are trained on all labelled rows.

    Args:
        max_grams: Maximum total number of n-grams across models, which bounds the data collected to
            the driver and sent to tasks. Models are pruned only above this limit: small ones stay
            intact, while large ones split the remaining budget equally and back off for their
            rarest n-grams.
    """
    text = text_or_empty(text_column)
    is_holdout = F.pmod(F.xxhash64(text), _CALIBRATION_FOLDS) == 0
    labelled_df = docs.select(F.col(label_column).cast("string"), is_holdout, text)
    labelled_df = labelled_df.toDF("lang", "spare", "text").where(
        F.col("lang").isNotNull()
    )
    model_variants = F.when(F.col("spare"), F.lit(["final"])).otherwise(
        F.lit(["final", "trial"])
    )
    counts = _count_ngrams(labelled_df).withColumn("use", F.explode(model_variants))
    with create_scratch_folder(docs.sparkSession, "languages") as scratch_dir:
        probs_df = materialize(
            compute_discounted_probabilities(counts, ["use", "lang"]), scratch_dir
        )
        table = (
            _prune_ngrams(probs_df, max_grams)
            .select("use", "lang", "gram", "share")
            .toArrow()
        )
    final_models, trial_models = (
        _collect_models(table.filter(pc.field("use") == variant))
        for variant in ("final", "trial")
    )
    identifier = LanguageIdentifier(
        trial_models, {}, character_hashes(), character_table(r"\p{L}")
    )
    calibration_stats = _cross_entropy_stats(labelled_df.where("spare"), identifier)
    return replace(identifier, models=final_models, usual_bits=calibration_stats)


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    text_column: str = "text",
    min_score: float = 0.02,
) -> DataFrame:
    """Predict each row's language from its full text, without a shuffle.

    Output columns replace existing columns of the same name. Ties go to the first language by name.
    The prediction is ``und`` with score 0 if the text is null or has no letters, or if there are no
    models. Rows are scored independently. Empty input produces an empty DataFrame.

    Returns:
        ``docs`` with ``lang_pred``, ``bits_per_char``, ``score`` and ``accepted`` (whether the
        score reaches ``min_score``). The score is a distribution-free upper bound, by Cantelli's
        inequality, on the fraction of that language's texts with at least this cross-entropy.
        It is 1 for a typical text and for languages without calibration texts.
    """
    schema = "lang_pred string, bits_per_char double, score double"
    predictions = with_text_columns(docs, text_column, schema, identifier.identify)
    is_accepted = F.col("bits_per_char").isNotNull() & (F.col("score") >= min_score)
    return predictions.withColumn("accepted", is_accepted)


def _count_ngrams(labelled_df: DataFrame) -> DataFrame:
    hashes = character_hashes()

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        groups = batch.select(["lang", "spare"]).to_pandas().groupby(["lang", "spare"])
        for (lang, is_holdout), row_indices in groups.indices.items():
            ngrams, _ = extract_ngrams(
                batch["text"].take(row_indices).cast(pa.string()), hashes
            )
            ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
            yield pa.repeat(lang, len(ngrams)), np.full(
                len(ngrams), is_holdout
            ), ngrams, counts

    counts = map_batches(
        labelled_df, "lang string, spare boolean, gram long, count long", count_batch
    )
    return counts.groupBy("lang", "spare", "gram").agg(
        F.sum("count").alias("occurrences")
    )


def _prune_ngrams(probs_df: DataFrame, max_grams: int) -> DataFrame:
    """Keep each model's most frequent n-grams up to its size limit, breaking ties by hash."""
    limit = _ngram_limit_per_model(probs_df, max_grams)
    if limit is None:
        return probs_df
    # Derive ranks from cumulative bucket sizes to avoid sorting a whole model in one task.
    bucket_keys = ["use", "lang", "occurrences", "lot"]
    probs_df = probs_df.withColumn(
        "lot", F.pmod(F.xxhash64("gram"), _TIE_BREAK_BUCKETS)
    )
    frequency_window = Window.partitionBy("use", "lang").orderBy(
        F.desc("occurrences"), "lot"
    )
    quota = limit - F.sum("count").over(frequency_window) + F.col("count")
    buckets = (
        probs_df.groupBy(*bucket_keys)
        .count()
        .withColumn("room", quota)
        .where(F.col("room") > 0)
    )
    rank = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("gram"))
    return (
        probs_df.join(buckets, bucket_keys)
        .withColumn("rank", rank)
        .where(F.col("rank") <= F.col("room"))
    )


def _ngram_limit_per_model(probs_df: DataFrame, max_grams: int) -> int | None:
    """Return the limit per large model after keeping small models intact, or None if all fit."""
    size = F.col("count")
    size_window = Window.orderBy("count", "lang")
    preceding_total = F.sum(size).over(size_window) - size
    num_remaining = F.count("*").over(
        size_window.rowsBetween(0, Window.unboundedFollowing)
    )
    sizes = probs_df.where(F.col("use") == "final").groupBy("lang").count()
    sizes = sizes.withColumn(
        "limit", F.floor((max_grams - preceding_total) / num_remaining)
    )
    total, limit = sizes.agg(F.zeroifnull(F.sum(size)), F.max("limit")).first()
    return limit if total > max_grams else None


def _collect_models(probs_table: pa.Table) -> dict[str, CharacterModel]:
    by_language = probs_table.group_by("lang").aggregate(
        [("gram", "list"), ("share", "list")]
    )
    by_language = by_language.sort_by("lang").select(
        ["lang", "gram_list", "share_list"]
    )
    return {
        lang.as_py(): CharacterModel.of(
            ngrams.values.to_numpy(), probs.values.to_numpy()
        )
        for lang, ngrams, probs in zip(*by_language.columns)
    }


def _cross_entropy_stats(
    holdout_df: DataFrame, identifier: LanguageIdentifier
) -> dict[str, tuple[float, float]]:
    bits = F.col("bits_per_char")
    smoothed_stddev = F.sqrt(F.var_pop(bits) + _PRIOR_DEVIATION**2 / F.count(bits))
    predictions = identify_languages(holdout_df, identifier).where(bits.isNotNull())
    stats = predictions.groupBy("lang_pred").agg(F.avg(bits), smoothed_stddev).collect()
    return {lang: (mean, stddev) for lang, mean, stddev in stats}
