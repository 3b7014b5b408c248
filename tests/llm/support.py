"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = [
    "row",
    "version",
    "lines",
    "deleted",
    "bytes",
    "removed",
    "score",
    "ids",
    "rules",
    "shard",
    "spans",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "\x00",
    "İ ǅ ß 𝒳 😀 中文",
    "a" * 3000,
    "tab\tand\r\nreturn",
    "    ",
]


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in [*CLASHING_NAMES, "a.b"]})


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, word_count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(words(rng, word_count, alphabet))


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow"))
