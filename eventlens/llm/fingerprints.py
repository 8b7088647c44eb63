"""Order MinHash: fingerprints that reflect edit distance (Marçais et al., 2019).

Standard MinHash treats a text as a set, so it ignores reordering and repetition. Order MinHash
numbers repeated k-mers by occurrence, and each signature component hashes several minimal k-mers
in text order.

Each component needs its own random ordering of the k-mers. They are placed on a hash ring once, and
each component starts from a different point on it. One sort plus a binary search per component thus
replaces a full scan per component. It runs as a single Spark expression, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.columns import count_below, let, text_or_empty

WORD_SEPARATOR = r"\s+"
CHARACTER_SEPARATOR = ""

# Captures the n-gram of up to four characters at each position. With single characters, the
# alphabet is so small that unrelated texts would share most of their k-mers.
_CHARACTER_NGRAM_PATTERN = r"(?s)(?=(.{1,4}))."

# Each k-mer is packed into a long: hash in the high 32 bits, position in the low 32 bits.
_POSITION_MASK = 2**32 - 1
_HASH_MASK = ~_POSITION_MASK


def fingerprint_documents(
    docs: DataFrame,
    *,
    text_column: str = "text",
    separator: str = WORD_SEPARATOR,
    k: int = 2,
    tuple_length: int = 2,
    parts: int = 64,
    max_unit_bytes: int = 16,
) -> DataFrame:
    """Add or replace a ``signature`` column with an integer array computed from the full text.

    The signature depends only on the text, so duplicates get identical signatures. Texts are padded
    so that even short ones have k-mers; null, empty and blank texts share one signature. Hash ties
    between k-mers are broken by position. Empty input produces an empty DataFrame.

    Args:
        separator: Regex that splits text into tokens, such as ``WORD_SEPARATOR`` or
            ``CHARACTER_SEPARATOR``.
        k: Number of tokens per k-mer.
        tuple_length: Number of minimal k-mers per component. Higher is more sensitive to order.
        parts: Number of components in the signature.
        max_unit_bytes: Maximum token size in UTF-8 bytes. Longer tokens are replaced by overlapping
            character n-grams, so that texts without separators are also sensitive to edits.
    """
    if min(k, tuple_length, parts, max_unit_bytes) < 1:
        raise ValueError("k, tuple_length, parts and max_unit_bytes must be positive.")

    def compute_signature(kmers: Column) -> Column:
        ring = F.sort_array(let(F.sort_array(kmers), _rehash_repeats))
        return let(
            ring,
            lambda bound_ring: _tuple_hashes(kmers, bound_ring, tuple_length, parts),
        )

    padding = F.array_repeat(F.lit(""), max(k - 1, 1))
    tokens = F.concat(
        padding, _split_units(text_or_empty(text_column), separator, max_unit_bytes)
    )
    kmers = let(F.concat(tokens, padding), lambda padded: _kmers(padded, k))
    return docs.withColumn("signature", let(kmers, compute_signature))


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of matching signature components.

    The result is 1 for identical texts and approaches 0 as their edit distance grows.
    """
    matches = F.zip_with(signature, other, lambda left, right: left == right)
    return F.size(F.array_remove(matches, False)) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per component."""
    hex_values = F.transform(
        signature, lambda x: F.right(F.lpad(F.hex(x), 16, "0"), F.lit(8))
    )
    return F.lower(F.array_join(hex_values, ""))


def _split_units(text: Column, separator: str, max_bytes: int) -> Column:
    def split_long_token(token: Column) -> Column:
        ngrams = F.regexp_extract_all(token, F.lit(_CHARACTER_NGRAM_PATTERN))
        return F.when(F.octet_length(token) > max_bytes, ngrams).otherwise(
            F.array(token)
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(text, separator), ""), split_long_token)
    )


def _kmers(tokens: Column, k: int) -> Column:
    def pack_kmer(i: Column) -> Column:
        return (
            F.xxhash64(*(tokens[i + j] for j in range(k)))
            .bitwiseAND(_HASH_MASK)
            .bitwiseOR(i)
        )

    return F.transform(F.sequence(F.lit(0), F.size(tokens) - k), pack_kmer)


def _rehash_repeats(ascending: Column) -> Column:
    """Rehash each repeated k-mer in a sorted array with its occurrence number."""

    def rehash_if_repeated(kmer: Column, i: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH_MASK)
        occurrence = i - count_below(ascending, kmer_hash)
        rehashed = F.xxhash64(kmer_hash, occurrence).bitwiseAND(_HASH_MASK)
        is_repeat = F.get(ascending, i - 1) >= kmer_hash
        return F.when(
            is_repeat, rehashed.bitwiseOR(kmer.bitwiseAND(_POSITION_MASK))
        ).otherwise(kmer)

    return F.transform(ascending, rehash_if_repeated)


def _tuple_hashes(kmers: Column, ring: Column, tuple_length: int, parts: int) -> Column:
    def hash_tuple(start: Column) -> Column:
        min_kmers = (
            ring[(start + offset) % F.size(ring)] for offset in range(tuple_length)
        )
        positions = F.array(
            *(kmer.bitwiseAND(_POSITION_MASK).cast("int") for kmer in min_kmers)
        )
        return F.hash(
            F.transform(
                F.sort_array(positions), lambda i: kmers[i].bitwiseAND(_HASH_MASK)
            )
        )

    ring_points = [(2**32 * i // parts - 2**31) << 32 for i in range(parts)]
    start_indices = F.transform(
        F.lit(ring_points), lambda point: count_below(ring, point)
    )
    return F.transform(start_indices, hash_tuple)
