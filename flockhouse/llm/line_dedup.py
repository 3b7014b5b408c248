"""Corpus-wide line deduplication.

Long runs are detected by winnowing (Schleimer et al., 2003), and shorter duplicates by each line's first occurrence.
Only built-in Spark functions are used. Occurrences are matched by aggregation instead of pairwise comparison, so a
footer shared by a third of the documents costs no more than any other lines.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flockhouse.llm.tables import (
    DOCUMENT_KEY,
    join_to_documents,
    stored,
    unnest_row,
    text_version,
    sanitized_text,
    working_tables,
)
from flockhouse.operators.skew import skew_join


def delete_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove duplicate lines from `text`, regardless of length or frequency, keeping the first occurrence.

    Blank lines are removed only inside a repeated run of three or more lines. See `delete_repeated_runs` for the
    ordering, comparison rules and output.
    """
    return _delete_repeats(docs, min_run=3, gram=2, single_lines=True)


def delete_repeated_runs(docs: DataFrame, min_run: int = 3, gram: int = 2) -> DataFrame:
    """Remove duplicate runs of at least `min_run` consecutive lines from `text`, keeping the first occurrence.

    Occurrences are ordered by document id, then by text hash for texts that share an id, then by starting line.
    Duplicates are detected on the original input. Comparison ignores leading and trailing whitespace and skips blank
    lines, but blank lines inside a duplicate run are removed with it.

    Adds `n_lines` and `n_lines_deleted` and preserves all rows. Texts with no deletions are unchanged, including
    nulls. A text with all its lines deleted becomes an empty string.

    Args:
        gram: Number of lines per fingerprint. Smaller values produce fewer fingerprints but more false positives to
            extend. Does not affect the result.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("A fingerprint needs from 1 to min_run lines.")
    return _delete_repeats(docs, min_run, gram, single_lines=False)


def _delete_repeats(
    docs: DataFrame, min_run: int, gram: int, single_lines: bool
) -> DataFrame:
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    with working_tables(docs.sparkSession) as materialize:
        fingerprints = materialize(winnow_fingerprints(docs_with_id, min_run, gram))
        duplicate_fingerprints = (
            fingerprints.groupBy("fingerprint")
            .agg(F.sum("positions").alias("positions"))
            .filter("positions > 1")
        )
        runs = _extend_matches(
            skew_join(fingerprints, duplicate_fingerprints, "fingerprint", "left_semi"),
            min_run,
        )
        runs = materialize(
            runs.unionByName(_single_line_runs(docs_with_id)) if single_lines else runs
        )
        position = struct(*DOCUMENT_KEY, "first_line")
        first_occurrences = runs.groupBy("run").agg(
            F.min(position).alias("first_place")
        )
        duplicate_runs = skew_join(runs, first_occurrences, "run", "inner").filter(
            position > col("first_place")
        )
        deleted_indices = array_distinct(
            flatten(collect_list(sequence("first_line", "last_line")))
        )
        deletions = stored(
            duplicate_runs.groupBy(*DOCUMENT_KEY).agg(deleted_indices.alias("deleted"))
        )
    return _apply_line_deletions(join_to_documents(docs, deletions))


def winnow_fingerprints(docs: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Select the minimum n-gram hash per window of `min_run` lines, merging consecutive windows that share it.

    Identical runs select identical fingerprints, so no duplicate is missed. Each row has the `fingerprint`, the hashed
    `lines` of its windows, and its occurrence count within them (`positions`). A match only needs to be extended
    across those lines, since the next fingerprint covers the following windows.
    """

    def hash_line(line: Column, line_idx: Column) -> Column:
        content = _trim_line(line)
        return when(
            content != "",
            struct(xxhash64(content).alias("hash"), line_idx.alias("number")),
        )

    def is_new_minimum(window_idx: Column) -> Column:
        return ~get("minima", window_idx).eqNullSafe(get("minima", window_idx - 1))

    def build_fingerprint(first_window: Column, change_idx: Column) -> Column:
        fingerprint = get("minima", first_window)
        n_lines = get("changes", change_idx + 1) - first_window + min_run - 1
        matching_ngrams = F.filter(
            F.slice("grams", first_window + 1, n_lines - gram + 1),
            lambda ngram_hash: ngram_hash == fingerprint,
        )
        return struct(
            fingerprint.alias("fingerprint"),
            size(matching_ngrams).alias("positions"),
            F.slice("lines", first_window + 1, n_lines).alias("lines"),
        )

    hashed_docs = docs.select(
        "doc_id",
        text_version(),
        _prevent_inlining(array_compact(transform(_split_lines(), hash_line))).alias(
            "lines"
        ),
    )
    return (
        hashed_docs.filter(size("lines") >= min_run)
        .withColumn(
            "grams",
            _prevent_inlining(
                _reduce_sliding_windows(
                    "lines", gram, lambda lines: xxhash64(lines["hash"])
                )
            ),
        )
        .withColumn(
            "minima",
            _prevent_inlining(
                _reduce_sliding_windows("grams", min_run - gram + 1, array_min)
            ),
        )
        .withColumn(
            "changes",
            _prevent_inlining(
                F.filter(sequence(lit(0), size("minima")), is_new_minimum)
            ),
        )
        .select(
            *DOCUMENT_KEY,
            inline(
                transform(F.slice("changes", 1, size("changes") - 1), build_fingerprint)
            ),
        )
    )


def _extend_matches(matches: DataFrame, min_run: int) -> DataFrame:
    """Extend each matched fingerprint in both directions into every run of `min_run` lines that selected it.

    A longer duplicate is fully covered by its overlapping runs.
    """
    runs = matches.select(
        *DOCUMENT_KEY,
        explode(_reduce_sliding_windows("lines", min_run, lambda lines: lines)).alias(
            "lines"
        ),
    )
    return runs.select(
        *DOCUMENT_KEY,
        col("lines.hash").alias("run"),
        array_min("lines.number").alias("first_line"),
        array_max("lines.number").alias("last_line"),
    )


def _single_line_runs(docs: DataFrame) -> DataFrame:
    """Return one run per non-blank line, keyed by two hashes because one would collide across billions of lines."""
    texts = docs.select("doc_id", text_version(), "text")
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(_split_lines()).alias("number", "line")
    )
    content = _trim_line(col("line"))
    return lines.filter(content != "").select(
        *DOCUMENT_KEY,
        array(xxhash64(content), xxhash64(lit(1), content)).alias("run"),
        col("number").alias("first_line"),
        col("number").alias("last_line"),
    )


def _apply_line_deletions(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn("lines", _split_lines())
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "deleted")
    deduplicated_text = array_join(
        transform(retained_indices, lambda line_idx: get("lines", line_idx)), "\n"
    )
    return unnest_row(
        docs,
        text=when(col("deleted").isNull(), col("text")).otherwise(deduplicated_text),
        n_lines=size("lines").cast("long"),
        n_lines_deleted=coalesce(array_size("deleted"), lit(0)).cast("long"),
    )


def _split_lines() -> Column:
    return split(sanitized_text(), "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r\f\v"))


def _prevent_inlining(array_col: Column) -> Column:
    """Return the same value in a form that Spark cannot inline into a lambda and recompute for every element."""
    return explode(array(array_col))


def _reduce_sliding_windows(
    array_col: str, window_size: int, reducer: Callable[[Column], Column]
) -> Column:
    starts = sequence(lit(1), size(array_col) - window_size + 1)
    return transform(
        starts, lambda start: reducer(F.slice(array_col, start, window_size))
    )
