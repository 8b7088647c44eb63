"""Queries that apply the LLM operators to a directory of tables and report one row per input."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.boilerplate import remove_lines, find_template_lines
from eventlens.llm.bpe import BytePairCodec, decode_ids, encode_texts
from eventlens.llm.language import fit_languages, identify_languages
from eventlens.llm.near_duplicates import near_duplicates
from eventlens.llm.packing import chunk_documents, pack_chunks, read_tokenizer
from eventlens.llm.similar_vectors import similar_vectors
from eventlens.llm.token_counts import count_tokens, from_sentencepiece
from eventlens.llm.toxicity import fit_from_labels, score_toxicity
from eventlens.sources.catalog import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set that is excluded from training.

    The result is null for a null id, which excludes the row from both training and evaluation.
    """
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether its text is typical enough to accept."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out())))
    held_out = is_held_out().alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "accepted", "bits_per_char"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored labels and return each document's toxicity score and toxic spans."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, fit_from_labels(docs, labels.filter(~is_held_out())))
    predicted = F.col("is_toxic").cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines found in three or more sources, not counting copied documents."""
    docs = read_table(spark, data_dir, "documents")
    return remove_lines(docs, find_template_lines(docs)).select(
        "doc_id", "text", "n_removed_lines"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links to near duplicates with the same label, and its group."""
    return similar_vectors(
        read_table(spark, data_dir, "embeddings"), label_column="label"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedy subword tokens, using a 32,000-token vocabulary."""
    automaton = from_sentencepiece(
        _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), automaton)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def hash_token_ids(ids: pa.Array) -> pa.Array:
        ends = np.cumsum(ids.value_lengths().to_numpy())
        ids_per_doc = np.split(ids.flatten().to_numpy().astype("<u4"), ends)[:-1]
        return pa.array(
            [hashlib.sha256(part).hexdigest() for part in ids_per_doc], pa.string()
        )

    ranks_path = _tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    codec = BytePairCodec.from_rank_file(ranks_path)
    return decode_ids(
        encode_texts(read_table(spark, data_dir, "documents"), codec), codec
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with its checksum."""
    chunks = build_training_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_chunks(chunks, capacity=SEQUENCE_TOKENS)


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of byte-level BPE token ids that fit a training sequence."""
    encode = read_tokenizer(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))
    return chunk_documents(
        docs, encode, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
