"""Tests for materializing intermediate results in a folder shared by all executors."""

from types import SimpleNamespace

import pytest

from roadledger.places.queries import street_network_rank
from roadledger.sources import scratch
from roadledger.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_with_cleanup,
    release,
    shared_folder,
)


def make_stub_session(master, conf):
    """Return a SparkSession stub with only the attributes that `shared_folder` uses."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_shared_folder():
    assert (
        shared_folder(make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///ck/"}))
        == "hdfs:///ck"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_stub_session(master, {}))


def test_local_session_reuses_shared_folder():
    session = make_stub_session("local[2]", {})
    assert shared_folder(session) == shared_folder(session)


def test_materialized_rows_are_read_from_shared_folder(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )


@pytest.fixture
def scratch_tables(monkeypatch, tmp_path):
    """Redirect scratch tables to an isolated folder and return a function that lists them."""
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    return lambda: set(tmp_path.glob("shared/*/rows"))


def test_only_materialized_tables_are_released(spark, tmp_path, scratch_tables):
    spark.range(5).write.parquet(str(tmp_path / "own"))
    input_df = spark.read.parquet(str(tmp_path / "own"))
    tables_before = scratch_tables()
    release(materialize(input_df), input_df)
    assert scratch_tables() == tables_before and input_df.count() == 5


def test_iterative_query_retains_only_input_and_final_tables(
    spark, city, scratch_tables
):
    tables_before = scratch_tables()
    street_network_rank(spark, city)
    assert len(scratch_tables() - tables_before) == 2


def test_cleanup_removes_intermediate_tables_and_preserves_inputs(
    spark, scratch_tables
):
    input_df = materialize(spark.range(5))
    tables_before = scratch_tables()
    result_df = materialize_with_cleanup(
        lambda: materialize(input_df.filter("id > 1")).union(input_df)
    )
    assert len(scratch_tables() - tables_before) == 1
    assert (input_df.count(), result_df.count()) == (5, 8)
