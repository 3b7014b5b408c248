"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus (Lee et al., 2022).

The suffix index finds anchors with a common prefix. Their byte windows are then checked for equality by grouping, which
avoids pairwise comparisons. When all of an anchor's windows match another's, as inside a copied passage, a single hash
confirms it. Runs of windows are only split at match boundaries, first into shorter runs and then into single windows.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from flockhouse.llm.suffix_index import (
    MIN_BYTES,
    SuffixIndex,
    to_byte_documents,
    context_bytes,
    context_hash,
    location_hash,
)
from flockhouse.llm.tables import (
    DOCUMENT_KEY,
    Materializer,
    broadcast_if_small,
    join_to_documents,
    stored,
    unnest_row,
    sanitized_text,
    working_folder,
    working_tables,
)
from flockhouse.operators.skew import skew_join

_RUN_COLUMNS = ["first", "last", "anchor"]
_VARIANT_KEY = ["core", "context"]


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones, and matches never span document boundaries. Every row is
    returned; see `remove_spans` for the output columns. Null, empty and short texts have nothing removed. Documents
    with duplicate ids are compared like any others.

    Args:
        batches: Number of id ranges used to load the corpus into a temporary index. Does not affect the result.
    """
    spark = docs.sparkSession
    with working_folder(spark) as work_dir:
        with working_folder(spark) as index_dir:
            index = SuffixIndex(spark, index_dir, min_bytes)
            for batch in _split_into_batches(docs, batches):
                index.add(batch)
            matches = stored(index.matches(), work_dir)
        return remove_spans(docs, find_repeated_spans(docs, matches, min_bytes))


def find_repeated_spans(
    docs: DataFrame, matches: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return the maximal duplicate spans (`removed`) of each affected document, given `SuffixIndex` matches on `docs`."""
    with working_tables(docs.sparkSession) as materialize:
        runs = matches.withColumns({"core": xxhash64("core"), "origin": lit(0)})
        classified = materialize(_classify_runs(runs, materialize))
        repeated = classified.filter("is_repeated").select(*DOCUMENT_KEY, *_RUN_COLUMNS)
        sources = to_byte_documents(docs).join(
            broadcast_if_small(_get_unresolved_doc_ids(classified, materialize)),
            "doc_id",
            "left_semi",
        )
        for width in (math.isqrt(min_bytes), 1):
            sources = materialize(
                _with_bytes(classified.filter("is_open"), sources, min_bytes)
            )
            runs = _split_runs(sources, width, min_bytes)
            classified = materialize(
                _classify_runs(runs, materialize)
                if width > 1
                else _flag_repeated_runs(runs)
            )
            repeated = repeated.union(
                classified.filter("is_repeated").select(*DOCUMENT_KEY, *_RUN_COLUMNS)
            )
        return stored(_maximal_spans(repeated, min_bytes))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans from `text`, adding the `removed` spans (`start`, `end`) and the remaining `kept_bytes`.

    If a span splits a multi-byte character, the leftover bytes stay in `kept_bytes` but are dropped from `text`.
    """
    joined = join_to_documents(docs, spans).withColumn(
        "bytes", sanitized_text().cast("binary")
    )
    starts = concat(array(lit(0)), col("removed.end"))
    ends = concat(col("removed.start"), array(length("bytes")))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    valid_segments = transform(
        segments,
        lambda segment: btrim(
            make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}")
        ),
    )
    return unnest_row(
        joined,
        text=coalesce(array_join(valid_segments, ""), "text"),
        removed=coalesce("removed", array()),
        kept_bytes=coalesce(array_join(segments, "").cast("binary"), "bytes"),
    )


def _split_into_batches(docs: DataFrame, batches: int) -> list[DataFrame]:
    quantiles = [batch / batches for batch in range(1, batches)]
    split_points = (
        docs.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    bounds = [-(1 << 63) - 1, *sorted(set(split_points or [])), (1 << 63) - 1]
    return [
        docs.filter(col("doc_id").between(low + 1, high))
        for low, high in pairwise(bounds)
        if low < high
    ]


def _aggregate_variants(runs: DataFrame) -> DataFrame:
    is_repeated = F.min(location_hash()) < F.max(location_hash())
    return runs.groupBy(*_VARIANT_KEY).agg(
        F.min(location_hash()).alias("example"), is_repeated.alias("is_repeated")
    )


def _flag_repeated_runs(runs: DataFrame) -> DataFrame:
    repeated = skew_join(
        runs, _aggregate_variants(runs).filter("is_repeated"), _VARIANT_KEY, "inner"
    )
    return repeated.select(*DOCUMENT_KEY, *_RUN_COLUMNS, "is_repeated")


def _classify_runs(runs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the runs of windows that are fully duplicated (`is_repeated`) or need further splitting (`is_open`).

    Runs with the same core but different contexts may share some windows, so one representative per context is
    marked open, unless every context for that core is already a duplicate.
    """
    variants = materialize(_aggregate_variants(runs))
    is_mixed = (count("*") > 1) & ~bool_and("is_repeated")
    mixed_cores = (
        variants.groupBy("core").agg(is_mixed.alias("is_mixed")).filter("is_mixed")
    )
    candidates = materialize(
        skew_join(variants, mixed_cores, "core", "left").filter(
            "is_repeated OR is_mixed"
        )
    )
    is_open = col("is_mixed").isNotNull() & (col("example") == location_hash())
    classified = runs.join(candidates, _VARIANT_KEY).select(
        *DOCUMENT_KEY, "origin", *_RUN_COLUMNS, "is_repeated", is_open.alias("is_open")
    )
    return classified.filter("is_repeated OR is_open")


def _get_unresolved_doc_ids(
    classified: DataFrame, materialize: Materializer
) -> DataFrame:
    return materialize(classified.filter("is_open").select("doc_id").distinct())


def _with_bytes(runs: DataFrame, sources: DataFrame, min_bytes: int) -> DataFrame:
    """Add each run's `bytes`, sliced from its source document or parent run."""
    join_keys = [*DOCUMENT_KEY, "origin"]
    runs_by_source = runs.groupBy(*join_keys).agg(
        collect_set(struct(*_RUN_COLUMNS)).alias("runs")
    )
    exploded = sources.join(runs_by_source, join_keys).select(
        *join_keys, "bytes", inline("runs")
    )
    return exploded.select(
        *DOCUMENT_KEY,
        *_RUN_COLUMNS,
        col("first").alias("origin"),
        context_bytes(min_bytes).alias("bytes")
    )


def _split_runs(runs: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Split runs into sub-runs of up to `width` windows, aligned to the anchor so equal windows are split identically.

    A sub-run's `core` is the hash of the bytes shared by every window it could contain.
    """

    def subrun_index(position_col: str) -> Column:
        return floor((col("anchor") - col(position_col)) / width).cast("int")

    subruns = runs.withColumn(
        "part", explode(sequence(subrun_index("last"), subrun_index("first")))
    )
    last_start = col("anchor") - col("part") * width
    core = xxhash64(
        substring("bytes", last_start - col("origin") + 1, min_bytes - width + 1),
        "part",
    )
    subruns = subruns.withColumns(
        {
            "first": greatest("first", last_start - width + 1),
            "last": least("last", last_start),
        }
    )
    return subruns.select(
        *DOCUMENT_KEY,
        "origin",
        *_RUN_COLUMNS,
        core.alias("core"),
        context_hash(min_bytes).alias("context")
    )


def _maximal_spans(runs: DataFrame, min_bytes: int) -> DataFrame:
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first")
    end = col("last") + min_bytes
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_ids = runs.withColumn("gap", col("first") > prev_max_end).withColumn(
        "span", count_if("gap").over(doc_window)
    )
    spans = with_span_ids.groupBy(*DOCUMENT_KEY, "span").agg(
        F.min("first").alias("start"), F.max(end).alias("end")
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )
