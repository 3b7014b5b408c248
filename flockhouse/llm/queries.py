"""Queries that run each corpus operator with production settings, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from flockhouse.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    secret_scan,
    suffix_dedup,
    token_files,
    toxicity,
)
from flockhouse.llm.minhash import SimilarityConfig
from flockhouse.llm.tables import read_table
from flockhouse.session import new_scratch_path


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with at most 10% of its characters edited, and list the matches."""
    docs = read_table(spark, data_dir, "documents")
    matches_df = decontamination.find_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    sorted_matches = sort_array(
        collect_set(struct("item_id", "distance", "start", "end"))
    )
    joined = docs.select("doc_id").join(
        matches_df.groupBy("doc_id").agg(sorted_matches.alias("matches")),
        "doc_id",
        "left",
    )
    return joined.select(
        "doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce(array_size("matches"), lit(0)).cast("long").alias("n_items"),
        coalesce("matches", array()).alias("matches"),
    )


def winnowed_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    return line_dedup.delete_repeated_lines(_texts(spark, data_dir))


def multi_index_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0)
    )


def trigram_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's secrets, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share at least 80% of their word bigrams."""
    return near_dedup.near_duplicate_groups(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    return packing.pack_chunks(
        _with_checksum(packing.split_into_chunks(_texts(spark, data_dir)))
    )


def viterbi_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans. One of four folds is `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = language_id.train_language_model(docs.filter(~col("held_out")))
    return language_id.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def flat_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, then read them back to report each document's start, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(_texts(spark, data_dir), output_dir)
    return _with_checksum(token_files.read_token_files(spark, output_dir))


def string_kernel_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of one of three folds are `held_out` from training."""
    docs = _texts(spark, data_dir)
    held_out = _fold_id(3) == 1
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return suffix_dedup.remove_repeats(_texts(spark, data_dir)).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
