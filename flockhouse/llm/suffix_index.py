"""An incremental index of sparse suffix arrays, organized into LSM-style levels (Bentley and Saxe, 1980).

Suffixes are sampled with minimizers. Each window of `min_bytes` has one content-defined anchor, so identical windows
select the same relative position (Grabowski and Raniszewski, 2015). This indexes about one suffix in 85 without missing
any match. Suffixes are sorted by their prefix, the first `depth` bytes.

Each level is a suffix array stored as a bucketed, sorted Parquet table, so two levels can be joined or merged without
a shuffle. Suffixes that share a prefix are collapsed into one row and recorded individually in a match log. This
keeps levels free of skew, no matter how often a passage repeats.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from flockhouse.llm.arrays import flatten_bytes, to_list_array, to_struct_array
from flockhouse.llm.tables import (
    DOCUMENT_KEY,
    eager_shuffle_cleanup,
    shuffle_partitions,
    stored,
    text_version,
    sanitized_text,
    working_tables,
)
from flockhouse.llm.workers import text_udf_column
from flockhouse.operators.skew import skew_join
from flockhouse.session import temporary_setting
from flockhouse.sources.files import HadoopDirectory

MIN_BYTES = 200
PREFIX_BYTES = 32
WINDOWS_PER_STEP = 1 << 16

# A suffix starts at `anchor` and represents the windows from `first` to `last`. `context` is the hash of their bytes.
SUFFIX_COLUMN_TYPES = {
    "doc_id": "long",
    "version": "long",
    "first": "int",
    "last": "int",
    "anchor": "int",
    "context": "long",
}
_SUFFIX_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SUFFIX_COLUMN_TYPES.items()
)


class SuffixIndex:
    """A suffix index stored in `folder`. It is created if missing; an existing index keeps its saved settings.

    A batch is committed by writing a small state file that lists its tables, so `add` is atomic. Files are never
    deleted automatically: tables under `levels` that are not in `self.levels` have been compacted and can be removed.

    Args:
        buckets: Number of files per level. Defaults to the session's shuffle partitions. Size it for the final corpus.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = MIN_BYTES,
        buckets: int | None = None,
    ):
        if min_bytes < 8:
            raise ValueError(
                "Anchors are chosen by eight bytes, so matches must have at least as many."
            )
        self._spark = spark
        self._folder = HadoopDirectory(spark, folder)
        self._state = dict(
            min_bytes=min_bytes,
            buckets=buckets or shuffle_partitions(spark),
            levels=[],
            logs=[],
        )
        if latest_state_file := self._folder.last_match("state-*.json"):
            self._state = self._folder.read_json(latest_state_file)
        self.min_bytes = self._state["min_bytes"]
        self.depth = min(PREFIX_BYTES, self.min_bytes)

    @property
    def levels(self) -> list[tuple[str, int]]:
        """The table path and batch count of each level, largest first."""
        return [tuple(level) for level in self._state["levels"]]

    def add(self, batch: DataFrame) -> None:
        """Index a batch of documents and log suffixes that share a prefix within it or with an earlier batch.

        Levels of equal size are compacted first, so each batch is joined against a logarithmic number of levels.
        """
        log_path = f"matches/{uuid.uuid4().hex}"
        # Without this setting, Spark ignores the sort order within buckets and re-sorts each level.
        sorted_scan = temporary_setting(
            self._spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true"
        )
        with sorted_scan, working_tables(self._spark) as materialize:
            levels = self.levels
            while len(levels) > 1 and levels[-1][1] == levels[-2][1]:
                (newer, n_batches), (older, _) = levels.pop(), levels.pop()
                levels.append(
                    (
                        self._write_level(
                            _merge_suffix_arrays(self._level(older), self._level(newer))
                        ),
                        2 * n_batches,
                    )
                )

            suffixes = materialize(anchored_suffixes(batch, self.min_bytes, self.depth))
            table_path = self._write_level(_suffix_array(suffixes))
            new_level = self._level(table_path)
            intra_batch_matches = skew_join(
                suffixes,
                new_level.filter("sole IS NULL").select("core"),
                "core",
                "left_semi",
            )
            cross_batch_matches = [
                _merge_scan(new_level, self._level(level_path))
                for level_path, _ in levels
            ]
            stored(
                reduce(DataFrame.unionByName, cross_batch_matches, intra_batch_matches),
                f"{self._folder.root}/{log_path}",
            )
        state = self._state | {
            "levels": [*levels, (table_path, 1)],
            "logs": [*self._state["logs"], log_path],
        }
        self._folder.create_json(f"state-{len(state['logs']):09d}.json", state)
        self._state = state

    def matches(self) -> DataFrame:
        """Return every suffix that shares its prefix with another. Some suffixes may appear twice.

        The result has the prefix (`core`) and the columns in `SUFFIX_COLUMN_TYPES`.
        """
        log_paths = [
            f"{self._folder.root}/{log_path}" for log_path in self._state["logs"]
        ]
        return self._spark.read.schema(f"core binary, {_SUFFIX_SCHEMA}").parquet(
            *log_paths
        )

    def _write_level(self, df: DataFrame) -> str:
        table_path = f"levels/{uuid.uuid4().hex}"
        with self._catalog_name() as table_name, eager_shuffle_cleanup(self._spark):
            writer = df.write.bucketBy(self._state["buckets"], "core").sortBy("core")
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=f"{self._folder.root}/{table_path}",
                compression="zstd",
            )
        return table_path

    def _level(self, table_path: str) -> DataFrame:
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} (core binary, sole struct<{_SUFFIX_SCHEMA}>) USING parquet "
                f"CLUSTERED BY (core) SORTED BY (core) INTO {self._state['buckets']} BUCKETS LOCATION {{location}}",
                location=f"{self._folder.root}/{table_path}",
            )
            return self._spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def anchored_suffixes(docs: DataFrame, min_bytes: int, depth: int) -> DataFrame:
    """Return the `depth`-byte prefix (`core`) and the `SUFFIX_COLUMN_TYPES` columns of the suffix at each anchor."""
    return_type = "array<struct<first: int, last: int, anchor: int>>"
    anchors = text_udf_column(
        docs.sparkSession, lambda: partial(_find_anchors, min_bytes, depth), return_type
    )
    anchors_df = (
        to_byte_documents(docs)
        .withColumn("anchors", anchors)
        .select("*", inline("anchors"))
    )
    prefix = substring("bytes", col("anchor") + 1, depth)
    return anchors_df.withColumns(
        {"core": prefix, "context": context_hash(min_bytes)}
    ).select("core", *SUFFIX_COLUMN_TYPES)


def to_byte_documents(docs: DataFrame) -> DataFrame:
    """Return the key, `text`, UTF-8 `bytes` and start offset (`origin`) of each document with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        text_version(),
        "text",
        sanitized_text().cast("binary").alias("bytes"),
        lit(0).alias("origin"),
    )


def context_bytes(min_bytes: int) -> Column:
    """Return the span covered by windows `first` to `last`, sliced from `bytes`, which starts at offset `origin`."""
    return substring(
        "bytes",
        col("first") - col("origin") + 1,
        col("last") - col("first") + min_bytes,
    )


def context_hash(min_bytes: int) -> Column:
    return xxhash64(col("anchor") - col("first"), context_bytes(min_bytes))


def location_hash() -> Column:
    return xxhash64(*DOCUMENT_KEY, "first")


def _suffix_array(suffixes: DataFrame) -> DataFrame:
    """Return one row per prefix (`core`). `sole` holds its only suffix, or null if several share the prefix."""
    unique_suffix = when(
        F.min(location_hash()) == F.max(location_hash()),
        struct(*(F.min(name).alias(name) for name in SUFFIX_COLUMN_TYPES)),
    )
    return suffixes.groupBy("core").agg(unique_suffix.alias("sole"))


def _merge_scan(new_level: DataFrame, old_level: DataFrame) -> DataFrame:
    """Return the suffixes whose prefix is unique within their own level but also occurs in the other level."""
    joined = new_level.toDF("core", "new").join(
        old_level.toDF("core", "old").hint("merge"), "core"
    )
    return (
        joined.select("core", explode(array("new", "old")).alias("sole"))
        .dropna()
        .select("core", "sole.*")
    )


def _merge_suffix_arrays(older: DataFrame, newer: DataFrame) -> DataFrame:
    joined = older.toDF("a", "old").join(
        newer.toDF("b", "new").hint("merge"), col("a") == col("b"), "full"
    )
    unique_suffix = when(col("b").isNull(), col("old")).when(
        col("a").isNull(), col("new")
    )
    return joined.select(coalesce("a", "b").alias("core"), unique_suffix.alias("sole"))


def _find_anchors(min_bytes: int, depth: int, texts: pa.Array) -> pa.Array:
    """Return each text's runs of windows that share an anchor, the leftmost position with the lowest 8-byte hash."""
    data, offsets = flatten_bytes(texts)
    n_candidates = min_bytes - depth + 1
    n_windows = len(data) - min_bytes + 1
    boundaries = np.union1d(offsets, offsets - min_bytes + 1)
    runs = [np.empty((4, 0), np.int32)]
    for start in range(0, n_windows, WINDOWS_PER_STEP):
        end = min(start + WINDOWS_PER_STEP, n_windows)
        anchors = start + _leftmost_minima(data[start:], end - start, n_candidates)
        anchor_changes = start + np.flatnonzero(np.diff(anchors, prepend=-1))
        run_starts = np.union1d(
            anchor_changes, boundaries[(boundaries > start) & (boundaries < end)]
        )
        text_indices = np.searchsorted(offsets, run_starts, "right") - 1
        relative_runs = (
            np.array(
                [
                    run_starts,
                    np.append(run_starts[1:], end) - 1,
                    anchors[run_starts - start],
                ]
            )
            - offsets[text_indices]
        )
        runs.append(
            np.vstack([text_indices, relative_runs])[
                :, run_starts + min_bytes <= offsets[text_indices + 1]
            ].astype(np.int32)
        )
    text_indices, run_starts, run_ends, anchors = np.hstack(runs)
    return to_list_array(
        to_struct_array(first=run_starts, last=run_ends, anchor=anchors),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _leftmost_minima(data: np.ndarray, n_windows: int, n_candidates: int) -> np.ndarray:
    size = n_windows + n_candidates - 1
    ngrams = np.ndarray(size, "<u8", data, strides=(1,))
    # Pack the position into the low 32 bits: it breaks ties and is the only part of the minimum that is needed.
    keys = (ngrams * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32) | np.arange(
        size, dtype=np.uint64
    )
    width = 1
    while width < n_candidates:
        stride = min(width, n_candidates - width)
        keys = np.minimum(keys[:-stride], keys[stride:])
        width = width + stride
    return (keys & 0xFFFFFFFF).view(np.int64)
