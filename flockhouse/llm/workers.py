"""Helpers for running vectorised Python on executors with bounded memory."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from flockhouse.llm.arrays import run_offsets, slice_by_bytes
from flockhouse.llm.tables import hadoop_path, sanitized_text
from flockhouse.session import new_scratch_path

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]

_supplied_contexts = weakref.WeakSet()
_function_cache: dict[str, ArrayFunction] = {}


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so only the driver needs it installed."""
    if spark.sparkContext in _supplied_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    file_system, path = hadoop_path(spark, f"{new_scratch_path(spark, 'library')}.zip")
    stream = file_system.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path.toString())
    _supplied_contexts.add(spark.sparkContext)


def make_text_function(
    spark: SparkSession, factory: Callable[[], ArrayFunction]
) -> ArrayFunction:
    """Wrap the function built by `factory` to run on executors, over size-limited slices of whole texts.

    Each worker caches its most recent function across tasks, so models load once and keep their cached state.
    """
    ship_library(spark)
    cache_key = uuid.uuid4().hex

    def compute(texts: pa.Array) -> pa.Array:
        function = _get_or_create_function(cache_key, factory)
        return pa.concat_arrays(
            [
                function(chunk.cast(pa.string()))
                for chunk in slice_by_bytes(texts, SLICE_BYTES)
            ]
        )

    return compute


def text_udf_column(
    spark: SparkSession, factory: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """Return a column computed from `text` by an Arrow UDF built with `make_text_function`."""
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each reference.
    return arrow_udf(
        make_text_function(spark, factory), result_type
    ).asNondeterministic()(sanitized_text())


def _get_or_create_function(
    cache_key: str, factory: Callable[[], ArrayFunction]
) -> ArrayFunction:
    if cache_key not in _function_cache:
        _function_cache.clear()
        _function_cache[cache_key] = factory()
    return _function_cache[cache_key]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `keys` so that no group spans two batches."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = run_offsets(*(pending[key].to_numpy() for key in keys))[-2]
        if last_group_start:
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None:
        yield pending


class WordCache:
    """Applies an expensive function once per distinct word, caching results until the cache reaches `most_bytes`.

    There is no eviction: frequent words appear early, so words first seen after the cache is full rarely recur.
    """

    def __init__(self, compute: ArrayFunction, most_bytes: int = 24 << 20):
        self._compute = compute
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct words, and each input word's index into those results."""
        encoded = words.dictionary_encode()
        matches = pc.index_in(self._words, value_set=encoded.dictionary)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        new_words = encoded.dictionary.take(miss_indices)
        new_results = self._compute(new_words)
        results = pa.concat_arrays(
            [self._results.filter(matches.is_valid()), new_results]
        )
        if self._words.nbytes + self._results.nbytes < self._most_bytes:
            self._words = pa.concat_arrays([self._words, new_words])
            self._results = pa.concat_arrays([self._results, new_results])
        positions = np.empty(len(results), np.int32)
        positions[np.concatenate([hit_indices, miss_indices])] = np.arange(len(results))
        return results, positions[encoded.indices.to_numpy()]
