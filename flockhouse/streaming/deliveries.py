"""Stream files from a landing zone and publish each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flockhouse.operators.loads import create_if_missing
from flockhouse.schema.model import Table
from flockhouse.sources.raw import RawLayer
from flockhouse.sources.store import Draft, TableStore

LAST_BATCH_MARKER = "last_micro_batch"
POLL_INTERVAL_SECONDS = 60


@dataclass(frozen=True)
class Landing:
    """A directory that receives Parquet files for one raw table, with its streaming read options.

    Attributes:
        max_files: Maximum number of files per micro-batch; the rest are deferred to later batches.
        poll_every: Trigger interval, such as '1 minute'. If unset, the query processes the available files and stops.
    """

    folder: str
    max_files: int | None = None
    poll_every: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        # With the default maxFileAge, Spark ignores files over a week older than the newest it has seen.
        reader = spark.readStream.schema(table.schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.folder)

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )


def start_streaming_load(
    table: Table,
    stream_df: DataFrame,
    load_batch: Callable[[Draft, DataFrame], None],
    landing: Landing,
    target: TableStore,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `stream_df` to `load_batch` and publishes one release per batch.

    The checkpoint is kept in the store, so a restarted query resumes where it stopped. Spark replays the last
    micro-batch after a crash; each release records its batch ID, so a published batch is not applied twice.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = f"{target.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        draft = target.draft()
        if draft.mark(table.name, LAST_BATCH_MARKER) == batch_key:
            # An aggregation commits its state only when its output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        load_batch(draft, batch_df)
        draft.set_mark(table.name, LAST_BATCH_MARKER, batch_key)
        draft.publish()

    initial_draft = target.draft()
    if table.name not in initial_draft:
        create_if_missing(initial_draft, table)
        initial_draft.publish()
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target.root}/_progress/{table.name}")
        .trigger(**landing.trigger)
        .foreachBatch(publish_batch)
        .start()
    )


def run_with_restart_on_landing(
    open_raw: Callable[[], RawLayer], start_query: Callable[[RawLayer], StreamingQuery]
) -> None:
    """Run a query until it terminates, restarting it on each new raw layer release to refresh its lookup data."""
    raw = open_raw()
    query = start_query(raw)
    while not query.awaitTermination(POLL_INTERVAL_SECONDS):
        if (latest_raw := open_raw()).release_no != raw.release_no:
            query.stop()
            raw, query = latest_raw, start_query(latest_raw)
