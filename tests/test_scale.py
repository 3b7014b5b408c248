"""Tests for query plan properties that matter at cluster scale but do not affect results on small tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from flockhouse.catalog import REPORTS
from flockhouse.conventions import DEFAULT_AS_OF
from flockhouse.operators.loads import (
    append_new,
    rejects_table_name,
    scan_buckets,
    upsert,
)
from flockhouse.operators.skew import skew_join
from flockhouse.operators.spread import Spread
from flockhouse.plans.landing import land_raw_layer
from flockhouse.quality.validation import (
    reconciliation_counts,
    update_reconciliation_counts,
)
from flockhouse.reports import cell_groups
from flockhouse.schema.raw import ATTENDANCE
from flockhouse.schema.star import FACT_CG_ATTENDANCE, FACT_SERVING, FACTS
from flockhouse.session import OPEN_FILES_PER_TASK, cut_lineage
from flockhouse.sources.store import TableStore
from flockhouse.star.attendance_loads import (
    LEDGER_TABLE,
    find_changed_buckets,
    build_ledger,
    read_attendance_and_meetings,
    read_attendance_since,
)
from flockhouse.star.loading import load_table, publish_table
from flockhouse.star.model import Star, derive_star
from flockhouse.streaming import attendance
from flockhouse.streaming.deliveries import Landing
from tests.support import (
    group,
    make_attendance,
    make_meeting,
    make_shift,
    values,
    write_raw,
    write_rows,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that plans as if every table were large, without forcing skew join optimization."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def hot_rows(cluster):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return cluster.range(60_000, numPartitions=8).select(
        xxhash64("id").alias("id"), key.alias("key")
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cross_joins_python_udfs_broadcasts_and_single_partition_sorts(
    cluster, awkward_dir, name
):
    plan = get_executed_plan(REPORTS[name](derive_star(cluster, awkward_dir)))

    assert not re.findall(
        r"Cartesian|NestedLoop|BroadcastExchange|Python|InPandas", plan
    )
    assert not re.findall(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_skewed_meeting_is_partitioned_by_composite_key_and_uses_skew_join(
    cluster, awkward_dir, hot_rows
):
    literal_columns = {
        "att_status": lit("1"),
        "att_user_role": lit("member"),
        "att_job_date": lit("2024-01-03"),
    }
    star = derive_star(cluster, awkward_dir)
    raw = star.raw.replacing(
        raw_attendance=hot_rows.toDF("att_user_key", "att_event_key").withColumns(
            literal_columns
        )
    )
    fact_df = Star(raw, star.as_of)["fact_cg_attendance"]

    assert fact_df.collect()
    assert re.search(
        r"hashpartitioning\(event_key\S*, member_key.*\n.*WindowGroupLimit .*Partial",
        get_executed_plan(fact_df),
    )
    assert "skew=true" in get_executed_plan(fact_df)


def test_building_report_triggers_no_spark_jobs(spark, awkward_dir):
    context = spark.sparkContext
    context.setJobGroup("planning", "building a report")

    cell_groups.cg_health(derive_star(spark, awkward_dir))

    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    assert context.statusTracker().getJobIdsForGroup("planning") == []


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    result_df = (
        skew_join(hot_rows, counts_df, "key", "inner")
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )

    assert len(result_df.collect()) == 5000
    assert "skew=true" in get_executed_plan(result_df)


def test_submission_rate_uses_skew_join_for_skewed_group(
    cluster, awkward_dir, hot_rows
):
    # Spark detects skew by compressed size, so the rows must differ in a shuffled column.
    start_time = concat(lit("2024-01-01 "), "event_id")
    events_df = hot_rows.toDF("event_id", "event_group_key").withColumns(
        {
            "event_startdatetime": start_time,
            "event_att_committed_at": start_time,
            "event_canceled": lit("0"),
        }
    )
    star = derive_star(cluster, awkward_dir)
    report_df = cell_groups.cg_submission_rate(
        Star(star.raw.replacing(raw_events=events_df), star.as_of)
    )

    assert report_df.collect()
    assert "skew=true" in get_executed_plan(report_df)


def test_incremental_attendance_load_prunes_source_and_target_partitions(
    cluster, make_raw, tmp_path
):
    raw_store, store = (
        TableStore(cluster, str(tmp_path / name)) for name in ("raw", "warehouse")
    )
    base_tables = {
        "groups": [group(1)],
        "events": [make_meeting(1), make_meeting(1_000, start="2024-05-01")],
    }
    records = [
        make_attendance(1, 1),
        make_attendance(1_000, 1, synced="2024-05-02"),
        make_attendance(1_000, 2, synced="2024-06-01"),
    ]
    publish_table(
        Star(make_raw(**base_tables, attendance=records[:2]), DEFAULT_AS_OF),
        FACT_CG_ATTENDANCE,
        store,
    )
    land_raw_layer(make_raw(**base_tables, attendance=records), raw_store)
    star = derive_star(cluster, raw_store.root)
    draft = store.draft()

    changed_buckets = cut_lineage(
        find_changed_buckets(build_ledger(star), draft.read(LEDGER_TABLE))
    )

    def get_partition_filters(df):
        return " ".join(
            re.findall(r"PartitionFilters: \[[^]]+]", get_executed_plan(df))
        )

    attendance_df, _ = read_attendance_and_meetings(star, changed_buckets)
    assert re.search(
        r"sync_month#\d+ IN \(2024-0[56],2024-0[56]\)",
        get_partition_filters(attendance_df),
    )
    assert re.search(
        r"sync_month#\d+ >= 2024-05",
        get_partition_filters(read_attendance_since(star, "2024-05-02")),
    )
    assert re.search(
        r"date_month#\d+ = 202405",
        get_partition_filters(scan_buckets(draft, FACT_CG_ATTENDANCE, changed_buckets)),
    )


def test_attendance_load_and_reconciliation_each_shuffle_records_once(
    cluster, tmp_path, written_plans
):
    draft = TableStore(cluster, str(tmp_path / "store")).draft()
    for batch_id, records in enumerate(
        [[make_attendance(1, 1)], [make_attendance(1, 1), make_attendance(1, 2)]]
    ):
        raw_dir = write_raw(
            tmp_path / str(batch_id),
            groups=[group(1)],
            events=[make_meeting(1)],
            attendance=records,
        )
        load_table(draft, derive_star(cluster, raw_dir), FACT_CG_ATTENDANCE)
        update_reconciliation_counts(draft, derive_star(cluster, raw_dir))

    plans = [
        plan
        for plan in written_plans
        if re.search(r"row_number|keys=\[att_event_key", plan)
    ]
    assert len(plans) == 4
    for plan in plans:
        assert (
            len(
                re.findall(
                    r"hashpartitioning\(att_event_key\S*, \d+\), REPARTITION_BY_NUM",
                    plan,
                )
            )
            == 1
        )
        assert not re.search(
            r"hashpartitioning\(\S*event_key\S*, (member_key|att_user_key)", plan
        )


@pytest.mark.parametrize(
    "table", [fact for fact in FACTS if fact.dated_by], ids=lambda table: table.name
)
def test_dated_fact_is_written_to_monthly_partitions_without_sort(
    spark, awkward_dir, store, table
):
    for _ in range(2):
        publish_table(derive_star(spark, awkward_dir), table, store)

    # The sort is part of the write command, so it only appears in the plans from Spark's execution history.
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    )
    insert_plans = [
        plan
        for plan in plans
        if f"InsertIntoHadoopFsRelationCommand {store.root}/{table.name}/" in plan
    ]
    assert ["Sort [date_year" in plan for plan in insert_plans] == [False, False]


def test_duplicate_and_undated_shifts_load_when_partitions_exceed_open_file_limit(
    make_raw, store
):
    dates = [
        f"{2020 + month // 12}-{month % 12 + 1:02}-01"
        for month in range(OPEN_FILES_PER_TASK + 4)
    ]
    raw = make_raw(
        serving_attendance=[
            make_shift(None, date, id=shift_id) for shift_id, date in enumerate(dates)
        ]
        * 2
    )
    shifts_df = raw["raw_serving_attendance"].withColumn(
        "sa_service_date", expr("if(sa_id > 0, sa_service_date, null)")
    )
    star = Star(raw.replacing(raw_serving_attendance=shifts_df), DEFAULT_AS_OF)

    stored_df = publish_table(star, FACT_SERVING, store)[FACT_SERVING.name]

    assert values(stored_df) == values(star[FACT_SERVING.name])
    assert len(stored_df.inputFiles()) == len(dates)


def test_task_count_scales_with_row_count_and_excludes_skewed_slices(spark):
    def compute_spread(num_slices):
        slices_df = (
            spark.range(num_slices)
            .toDF("slice")
            .withColumn("rows", expr("if(slice = 7, 1000000, 100)"))
        )
        return Spread.of(slices_df, "rows", 1_000)

    assert (compute_spread(10_001), compute_spread(100_001)) == (
        Spread([7], 1_000),
        Spread([7], 10_000),
    )
    assert compute_spread(0) == Spread([], spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("lines_per_task", [12, 1_000])
def test_skewed_duplicate_and_invalid_records_load_and_reconcile_consistently(
    make_star, store, monkeypatch, lines_per_task
):
    # The patch target must match the constant's name in each module (LINES_PER_TASK in attendance_loads).
    for module in ("star.attendance_loads", "quality.validation"):
        monkeypatch.setattr(f"flockhouse.{module}.LINES_PER_TASK", lines_per_task)
    # The unparseable date and status flag are synthetic test values.
    base_tables = {
        "groups": [group(1)],
        "events": [
            make_meeting(1),
            make_meeting(1_000),
            make_meeting(2_000, start="TBC"),
            make_meeting(3_000),
        ],
    }
    invalid_records = [
        make_attendance(None, 1),
        make_attendance(1, None),
        make_attendance(1_000, 5, "?"),
        make_attendance(2_000, 1),
        make_attendance(9_000, 1),
    ]
    first_batch = [
        *[make_attendance(1, 1, "0")] * 20,
        make_attendance(1, 1),
        make_attendance(1_000, 1, "0"),
        make_attendance(1_000, 1, synced=None),
        *invalid_records,
    ]
    second_batch = [
        make_attendance(event_key, member_key, "0", synced="2024-02-01")
        for event_key in (1, 1_000)
        for member_key in (1, 2, 2)
    ]
    draft = store.draft()
    count_columns = ("slice", "lines", "rejected", "superseded")

    for records in ([], first_batch, first_batch + second_batch):
        star = make_star(**base_tables, attendance=records)
        load_table(draft, star, FACT_CG_ATTENDANCE)
        counts_df = update_reconciliation_counts(draft, star).where("lines > 0")
        assert values(counts_df, *count_columns) == values(
            reconciliation_counts(star.raw["raw_attendance"], star.meetings),
            *count_columns,
        )

    loaded_rows = values(
        draft[FACT_CG_ATTENDANCE.name], "event_key", "member_key", "attended"
    )
    assert loaded_rows == [(1, 1, 1), (1, 2, 0), (1_000, 1, 0), (1_000, 2, 0)]
    assert values(draft[rejects_table_name(FACT_CG_ATTENDANCE)], "att_event_key") == [
        1,
        1_000,
        2_000,
    ]
    full_load = publish_table(star, FACT_CG_ATTENDANCE, store)
    assert values(full_load[FACT_CG_ATTENDANCE.name]) == values(
        star[FACT_CG_ATTENDANCE.name]
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_streaming_upsert_avoids_unnecessary_shuffles(
    cluster, tmp_path, written_plans, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(attendance, "CROWDED_MEETING", 2)
    raw = derive_star(
        cluster,
        write_raw(tmp_path / "raw", groups=[group(1)], events=[make_meeting(1)]),
    ).raw
    landing = Landing(str(tmp_path / "landing"))
    store = TableStore(cluster, str(tmp_path / "store"))
    for batch_id, records in enumerate(
        [
            [make_attendance(1, 1), make_attendance(1, 2)],
            [make_attendance(1, 2, "0", synced="2024-02-01")],
        ]
    ):
        write_rows(f"{landing.folder}/{batch_id}.parquet", ATTENDANCE, records)
        written_plans.clear()
        attendance.stream_attendance(
            landing, raw["raw_events"], raw["raw_groups"], store
        ).awaitTermination()

    [dedup_plan] = [plan for plan in written_plans if "row_number" in plan]
    [rewrite_plan] = [
        plan for plan in written_plans if re.search(r"member_key\S*, LeftAnti", plan)
    ]
    assert (
        bool(re.search(r"hashpartitioning\(event_key\S*, member_key", dedup_plan))
        == crowded
    )
    assert "hashpartitioning" not in rewrite_plan
    assert values(
        store.latest()[attendance.LIVE_ATTENDANCE.name], "member_key", "attended"
    ) == [(1, 1), (2, 0)]


def test_micro_batch_is_scanned_once_for_meetings_and_once_per_table(
    make_raw, store, tmp_path, written_plans
):
    raw = make_raw(groups=[group(1)], events=[make_meeting(1)])
    landing = Landing(str(tmp_path / "landing"))
    for batch_id, records in enumerate(
        [
            [make_attendance(1, 1), make_attendance(1, 2)],
            [make_attendance(1, 2, "0", synced="2024-02-01"), make_attendance(2, 1)],
        ]
    ):
        write_rows(f"{landing.folder}/{batch_id}.parquet", ATTENDANCE, records)
        written_plans.clear()
        attendance.stream_attendance(
            landing, raw["raw_events"], raw["raw_groups"], store
        ).awaitTermination()

    [rewrite_plan] = [
        plan for plan in written_plans if re.search(r"member_key\S*, LeftAnti", plan)
    ]
    assert "".join(written_plans).count("Scan ExistingRDD") == 4
    assert (
        "ReadSchema: struct<file:string,event_key:bigint,member_key:bigint>"
        in rewrite_plan
    )


@pytest.mark.parametrize(
    ("load", "narrowed"), [(append_new, True), (append_new, False), (upsert, False)]
)
def test_load_does_not_broadcast_existing_keys(
    make_star, store, written_plans, load, narrowed
):
    serving_df = make_star(serving_attendance=[make_shift(1), make_shift(2)])[
        FACT_SERVING.name
    ]
    draft = store.draft()
    load(draft, FACT_SERVING, serving_df.where("serving_key = 1"))
    written_plans.clear()

    load(
        draft,
        FACT_SERVING,
        serving_df,
        among=draft.read(FACT_SERVING.name) if narrowed else None,
    )

    assert re.findall(r"(\w+Join) \S+, \[serving_key", "".join(written_plans)) == [
        "SortMergeJoin"
    ]
    assert values(draft.read(FACT_SERVING.name), "serving_key") == [1, 2]


def test_attendance_is_read_in_small_splits_regardless_of_core_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    source_df = session.range(2_400_000, numPartitions=4).select(
        xxhash64("id").alias("att_event_key")
    )
    source_df.write.parquet(str(tmp_path / "raw_attendance.parquet"))

    attendance_df = derive_star(session, str(tmp_path)).raw["raw_attendance"]

    assert (
        values(attendance_df.groupBy(spark_partition_id()).count(), "count")
        == [600_000] * 4
    )
    assert attendance_df.sparkSession is session


def test_risk_model_builds_examples_in_small_partitions_and_restores_config(
    spark, make_star, monkeypatch
):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    partition_sizes = []
    original_size = spark.conf.get(config_key)

    def capture_partition_size(df):
        partition_sizes.append(df.sparkSession.conf.get(config_key))
        return cut_lineage(df)

    monkeypatch.setattr(
        "flockhouse.insights.lapse_risk.cut_lineage", capture_partition_size
    )
    REPORTS["lost_sheep_risk"](make_star())

    assert (partition_sizes, spark.conf.get(config_key)) == (
        [str(16 << 20)],
        original_size,
    )
