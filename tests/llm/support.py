"""Synthetic text generators and plain-Python helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu sa te ro pi da ve".split(),
    "bb": "schw ung ört ich zum äck brü gel heit pf".split(),
    "cc": "ко ми да ру ше ст вы ня жи ло".split(),
}
# Text fragments that get special handling during pre-tokenization.
EDGE_CASE_FRAGMENTS = [
    *"'stdmS1aé!²漢😀\0 \n\t\r\x1c\x85\xa0\u2003\u0301",
    *["re", "ll", "ve", "  ", "the", "-----", "<|", "<|endoftext|>"],
]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in names])


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, word_count, lang))


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def find_connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
