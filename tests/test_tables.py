"""Test that table loads are atomic and idempotent, and leave unrelated data unchanged."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from punctuality.jobs import incremental
from punctuality.operators.flights import build_flight_records, build_flight_states
from punctuality.sinks import tables
from punctuality.sinks.tables import AppendTable, KeyedTable
from punctuality.sources.archive import Archive
from tests.support.inputs import at, create_df_from_rows
from tests.support.results import collect_sorted_rows

SCHEMA = {"day": "timestamp", "state": "string", "total": "bigint"}


def rows(spark, *values: tuple):
    return create_df_from_rows(spark, SCHEMA, values)


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    assert table.append(rows(spark, (at(1), "NY", 1)), "load-1")
    assert table.append(rows(spark, (at(1), "NY", 1)), "1")
    assert not table.append(rows(spark, (at(2), "CA", 2)), "load-1")
    assert collect_sorted_rows(table.read()) == [(at(1), "NY", 1)] * 2


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["day", "state"], F.to_date("day"))
    table.upsert(
        rows(
            spark, (at(1), "NY", 1), (at(2), "NY", 1), (at(2), None, 1), (None, "NY", 1)
        ),
        "first",
    )
    initial_partitions = table.current_parts()
    table.upsert(
        rows(spark, (at(2), None, 2), (at(3), "CA", 2), (None, "NY", 2)), "second"
    )
    assert not table.upsert(rows(spark, (at(2), None, 1)), "first")

    reopened = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["day", "state"], F.to_date("day")
    )
    expected = [
        (None, "NY", 2),
        (at(1), "NY", 1),
        (at(2), None, 2),
        (at(2), "NY", 1),
        (at(3), "CA", 2),
    ]
    assert collect_sorted_rows(reopened.read()) == expected
    assert [
        partition
        for partition, directory in initial_partitions.items()
        if reopened.current_parts()[partition] == directory
    ] == ["2025-03-01"]


def test_retention_bounds_commit_records_and_data_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 3)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["state"]).upsert(
        rows(spark, (at(1), "old", 0)), "earlier-run"
    )
    (previous_run_dir,) = tmp_path.glob("0*")
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["state"])
    max_dir_count = 0
    for batch_id in range(40):
        table.upsert(
            rows(spark, (at(1), f"S{batch_id % 4}", batch_id)), f"batch-{batch_id}"
        )
        max_dir_count = max(max_dir_count, len(list(tmp_path.glob("0*"))))

    assert collect_sorted_rows(table.read(), "state", "total") == [
        ("S0", 36),
        ("S1", 37),
        ("S2", 38),
        ("S3", 39),
        ("old", 0),
    ]
    assert max_dir_count <= tables.MAX_FOLDERS_PER_PART + tables.VERSIONS_KEPT + 2
    assert len(list(tmp_path.glob("_receipts/0*"))) == tables.VERSIONS_KEPT + 1
    assert previous_run_dir.exists()
    assert not table.upsert(rows(spark, (at(1), "S0", 0)), "batch-0")


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["state"])
    table.upsert(rows(spark, *((at(1), f"S{i}", 1) for i in range(100))), "first")
    table.upsert(rows(spark, (at(1), "S7", 2)), "second")
    assert spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count() == 101
    assert collect_sorted_rows(table.read().groupBy("total").count()) == [
        (1, 99),
        (2, 1),
    ]


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    def fail_merge(existing_df, changes_df):
        return changes_df.withColumn(
            "total", F.raise_error("a lost executor").cast("bigint")
        )

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["day", "state"], F.to_date("day"))
    table.upsert(rows(spark, (at(1), "NY", 1)), "first")
    changes_df = rows(spark, (at(1), "NY", 2), (at(2), "NY", 2))
    with pytest.raises(PySparkException, match="a lost executor"):
        table.merge(changes_df, "second", fail_merge)
    assert collect_sorted_rows(table.read()) == [(at(1), "NY", 1)]
    assert table.upsert(changes_df, "second")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(changes_df)


@pytest.mark.parametrize("load", ["", "../elsewhere", "a*", "a@b"])
def test_invalid_load_name_is_rejected(spark, tmp_path, load):
    with pytest.raises(ValueError, match="load name"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(rows(spark), load)


def test_flight_records_are_independent_of_load_order_and_overlap(
    spark, tmp_path, odd_archive
):
    events_df = Archive(spark, odd_archive).events()
    table = incremental.flight_table(spark, str(tmp_path))
    load_filters = {
        "newest": "event_id > 400",
        "oldest": "event_id <= 400",
        "again": "info_type = 'D'",
    }
    for load_name, condition in load_filters.items():
        incremental.upsert_flights(table, events_df.filter(condition), load_name)
    assert collect_sorted_rows(
        build_flight_records(table.read())
    ) == collect_sorted_rows(build_flight_records(build_flight_states(events_df)))
