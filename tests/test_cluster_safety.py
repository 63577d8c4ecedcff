"""Tests that cluster runs avoid node-local storage and that results are independent of the session time zone."""

import pytest

from punctuality import workspace
from punctuality.plans import statistics
from punctuality.session import overridden
from punctuality.sinks import database
from tests.support.results import assert_same_result, run_sql


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(workspace.SHARED_FOLDER_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert workspace.get_shared_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        workspace.get_shared_folder(spark)


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(ValueError, match="shared one"):
        database.get_embedded_database(spark)


def test_rollup_uses_utc_days_regardless_of_session_time_zone(spark, odd_archive):
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        rollup_df = statistics.state_stats_rollup(spark, odd_archive)
        assert_same_result(
            rollup_df, run_sql(odd_archive, statistics.STATE_STATS_ROLLUP_SQL)
        )
