"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": ["sk", "or", "th", "ul", "ga", "rn", "ød", "vi"],
    "south": ["la", "mi", "ño", "pe", "ca", "ia", "zu", "be"],
    "east": ["ка", "но", "ри", "ст", "да", "же", "лю", "мо"],
}

# Characters that tokenizer split patterns often mishandle.
EDGE_CASE_CHARS = "ab1's.tl \n\t\r\x0b\x1c\x85\xa0 　éàß漢😀́"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "same text twice",
    "same text twice",
    "It's 12 €,  naïve  é 😀\x00\x1f 漢字\n\n <|endoftext|>'ll ",
    "x" * 70_000,
    "a very long text. " * 20_000,
]


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate random text in a synthetic language."""
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str, *extra_cols: str
) -> DataFrame:
    """Build a DataFrame of up to two partitions, with extra columns to test name collisions."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    rows = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return rows.coalesce(2).withColumns({name: F.lit("extra") for name in extra_cols})


def documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_cols: str
) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id long, text string", *extra_cols)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def connected_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest index in its connected component, checking all pairs."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                new_label, old_label = sorted((labels[i], labels[j]))
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    return labels
