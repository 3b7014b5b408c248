import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, when

from flockhouse.llm.sampling import stratified_sample
from flockhouse.llm.tables import hadoop_path, stored, working_tables
from flockhouse.llm.workers import WordCache, align_batches_to_groups


def test_sample_is_capped_per_stratum_and_independent_of_partitioning(spark):
    stratum = when(col("id") < 5, "rare").when(col("id") > 10, "common")

    single_partition_df, multi_partition_df = (
        stratified_sample(spark.range(0, 5_000, 1, num_partitions), "id", stratum, 20)
        for num_partitions in (1, 3)
    )

    assert dict(single_partition_df.groupBy(stratum).count().collect()) == {
        "rare": 5,
        "common": 20,
    }
    assert single_partition_df.collect() == multi_partition_df.collect()
    with pytest.raises(ValueError, match="classes"):
        stratified_sample(spark.range(5_000), "id", col("id"), 20)


def test_context_exit_deletes_working_tables_and_keeps_stored_tables(spark):
    with working_tables(spark) as materialize:
        working_df = materialize(spark.range(3))
        file_system, path = hadoop_path(spark, working_df.inputFiles()[0])
        stored_df = stored(working_df)

    assert not file_system.exists(path)
    assert (
        stored_df.count() == 3
        and spark.conf.get("spark.checkpoint.dir") in stored_df.inputFiles()[0]
    )


@pytest.mark.parametrize(
    ("most_bytes", "computed"), [(1_000, ["a", "b", "c"]), (0, ["a", "b", "c", "b"])]
)
def test_word_cache_results_are_independent_of_capacity(most_bytes, computed):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.utf8_upper(words),
        most_bytes,
    )

    results = [
        pc.take(*cache(pa.array(words))).to_pylist()
        for words in (["a", "b", "a"], ["c", "b"])
    ]

    assert (results, cache_misses) == ([["A", "B", "A"], ["C", "B"]], computed)


def test_batches_split_only_at_group_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]

    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ] == [[1, 1], [2, 2, 2], [3]]
