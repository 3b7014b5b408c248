"""Helpers for reading corpus tables and materializing intermediate results to storage that survives executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from flockhouse.session import new_scratch_path, temporary_setting

# Composite key that identifies a document even when its id is reused. See `text_version`.
DOCUMENT_KEY = ["doc_id", "version"]
# A hash table of this many 64-bit keys takes about 50 MB.
MAX_BROADCAST_KEYS = 1_000_000

Materializer = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_version() -> Column:
    return xxhash64(sanitized_text()).alias("version")


def join_to_documents(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join `docs` to `annotations`, nesting each original row in the struct `row` and exposing its `text`.

    Expects at most one annotation row per document. Annotations grow with the corpus and expand considerably when
    read, so they are never broadcast. A shuffle hash join also avoids sorting the texts.
    """
    nested_docs = docs.select(struct("*").alias("row"), "doc_id", text_version())
    return nested_docs.join(
        annotations.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    ).withColumn("text", col("row.text"))


def unnest_row(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the struct `row`. Each of `new_columns` replaces the column of the same name or is appended."""
    # Use two selects. Otherwise a lambda in `new_columns` would resolve a name to the flattened column of that name.
    nested = rows.select(
        "row",
        struct(*(column.alias(name) for name, column in new_columns.items())).alias(
            "added"
        ),
    )
    fields = {
        name.lower(): (parent.name, name)
        for parent in nested.schema
        for name in parent.dataType.names
    }
    return nested.select(
        *(col(parent)[name].alias(name) for parent, name in fields.values())
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized table of keys and add a broadcast hint if it is small, to avoid shuffling the texts."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as compressed Parquet and read it back. `path` defaults to a new shared scratch path."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "step")
    # Limit the Arrow batch size, since a Python worker holds several copies of each input batch and its result.
    with eager_shuffle_cleanup(spark), temporary_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
    ):
        rows.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in shared scratch storage and delete it on exit."""
    folder = new_scratch_path(spark, "work")
    try:
        yield folder
    finally:
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames like `stored`, into temporary tables that are deleted on exit."""
    with working_folder(spark) as folder:
        yield lambda rows: stored(rows, f"{folder}/{uuid.uuid4().hex}")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as a write finishes, instead of waiting for garbage collection."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Resolve `location` to a Hadoop `FileSystem` and `Path` using the session's configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
