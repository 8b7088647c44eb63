"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory. All stages except the last
preserve the input schema. Filters run first to reduce the data shuffled by later stages.
Boilerplate is removed before near-duplicate detection because it inflates the similarity of
unrelated documents and lowers that of true duplicates.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.boilerplate import remove_lines, find_template_lines
from eventlens.llm.columns import unique_column_name
from eventlens.llm.language import fit_languages, identify_languages
from eventlens.llm.near_duplicates import drop_near_duplicates
from eventlens.llm.packing import assemble_sequences, pack_chunks
from eventlens.llm.queries import SEQUENCE_TOKENS, is_held_out, build_training_chunks
from eventlens.llm.toxicity import fit_from_labels, score_toxicity
from eventlens.session import materialize, create_scratch_folder
from eventlens.sources.catalog import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in ``lang`` or contain no letters.

    Rows with a null ``lang`` are excluded from training but still classified. Duplicate rows get
    the same result.
    """
    identified = identify_languages(
        _nest_row(docs), fit_languages(docs.filter(~is_held_out()))
    )
    return identified.filter("accepted").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic word learned from ``labels``. Null and empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    scored = score_toxicity(_nest_row(docs), fit_from_labels(docs, labels))
    return scored.filter(~F.col("is_toxic")).select("document.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in three or more sources, and drop documents left blank as a result.

    Duplicate documents don't add to a line's source count, so they are left for the next stage to
    deduplicate. ``n_chars`` is recomputed. Texts that were already null or blank are kept.
    """
    cleaned = remove_lines(_nest_row(docs), find_template_lines(docs))
    cleaned = cleaned.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    cleaned_column = unique_column_name(docs, "cleaned")
    cleaned = cleaned.select("document.*", F.col("text").alias(cleaned_column))
    updates = {
        "text": F.col(cleaned_column),
        "n_chars": F.length(cleaned_column).cast("long"),
    }
    return cleaned.withColumns(updates).drop(cleaned_column)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ``doc_id``.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's token chunks a sequence and offset. Null text is treated as empty."""
    return pack_chunks(build_training_chunks(docs), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Intermediate tables are written to the shared scratch directory, and each is deleted once the
    next is complete. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a struct so added columns can't overwrite it."""
    return docs.select("text", F.struct("*").alias("document"))


def main() -> None:
    """Run the pipeline from the command line, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, options.data_dir)).write.parquet(options.output)


if __name__ == "__main__":
    main()
