from types import SimpleNamespace

import pytest

from flockhouse.session import (
    cut_lineage,
    run_in_parallel,
    rebind_to_session,
    clone_session_with_config,
    get_shared_dir,
    temporary_setting,
)


def session_without_shared_folder(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_cut_lineage_writes_to_configured_checkpoint_dir(spark):
    files = cut_lineage(spark.range(3)).inputFiles()

    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_folder(master))


def test_get_shared_dir_reuses_temp_dir_in_local_mode():
    session = session_without_shared_folder("local[2]")

    assert get_shared_dir(session) == get_shared_dir(session)


@pytest.mark.parametrize(
    "name", ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
)
def test_temporary_setting_restores_original_config(spark, name):
    original_config = spark.conf.getAll

    with temporary_setting(spark, name, "3"):
        assert spark.conf.get(name) == "3"

    assert spark.conf.getAll == original_config


def test_rebound_dataframe_uses_cloned_config_without_affecting_original_session(spark):
    config_key = "spark.sql.shuffle.partitions"

    df = rebind_to_session(
        clone_session_with_config(spark, config_key, "3"), spark.range(2)
    )

    assert (
        df.count(),
        df.sparkSession.conf.get(config_key),
        spark.conf.get(config_key),
    ) == (2, "3", "8")
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )


def test_parallel_actions_inherit_job_properties_and_return_in_order(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")

    assert run_in_parallel(
        spark, lambda: context.getLocalProperty("owner"), lambda: 2
    ) == ["nightly", 2]


def test_pending_actions_are_skipped_after_failure(spark):
    started = []

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark,
            lambda: started.append(1),
            lambda: 1 / 0,
            lambda: started.append(3),
            workers=1,
        )

    assert started == [1]
