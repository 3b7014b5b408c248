"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `documents`,
`labels` and `benchmark` tables. All stages except the last preserve their input columns. Null and empty texts pass
every filter and are packed as a single end token, and empty input produces empty output. Handling of null and
duplicate ids depends on each stage's underlying operator.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from flockhouse.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from flockhouse.llm.tables import read_table, stored, unnest_row
from flockhouse.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `data_dir` and drop the documents it flags."""
    model = toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then update `n_chars` and drop documents that become blank."""
    deduped_df = line_dedup.delete_repeated_lines(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    is_changed = col("n_lines_deleted") > 0
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = when(is_changed, length("text")).otherwise(
            col("row.n_chars")
        )
    return unnest_row(
        deduped_df.filter(~is_changed | col("text").rlike(r"\S")), **column_updates
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position. See also `packing.assemble_sequences`."""
    return packing.pack_chunks(packing.split_into_chunks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="a new folder for the sequences")
    options = parser.parse_args()
    packing.assemble_sequences(run(build_session(), options.tables)).write.parquet(
        options.target
    )
