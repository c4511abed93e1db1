"""Tests for raw table retention, compaction and file deletion safeguards."""

import math
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from newstide import scratch
from newstide.files import CreatedPaths
from newstide.jobs.compaction import raw_history_compaction
from newstide.jobs.retention import enforce_retention
from newstide.jobs.verify import UnreadableTableError, verify_tables_job
from newstide.sinks.feed_store import FeedStore
from newstide.sources.layouts import BY_DAY, BY_SLICE
from newstide.sources.schemas import EVENTS, FEEDS, GKG, MENTIONS
from newstide.sources.tables import read_feed, read_mentions
from tests.support import (
    DAY,
    HOUR,
    NOON,
    QUARTER_HOUR,
    assert_same_rows,
    list_data_files,
    make_table_df,
    collect_sorted_rows,
    run_sql,
    write_table,
)

BATCH_AGES = [DAY, HOUR + QUARTER_HOUR, HOUR + QUARTER_HOUR, HOUR, QUARTER_HOUR]


def create_populated_store(spark, root_dir, layout=BY_SLICE) -> FeedStore:
    store = FeedStore(spark, str(root_dir), layout)
    store.replace(
        MENTIONS.table,
        make_table_df(
            spark, MENTIONS.table, "batch_ts", [(NOON - age,) for age in BATCH_AGES]
        ),
    )
    store.replace(
        EVENTS.table, make_table_df(spark, EVENTS.table, "batch_ts", [(NOON,)])
    )
    return store


@pytest.mark.parametrize("layout", [BY_SLICE, BY_DAY], ids=lambda layout: layout.column)
def test_retention_deletes_rows_over_an_hour_older_than_latest_batch(
    spark, tmp_path, layout
):
    store = create_populated_store(spark, tmp_path, layout)
    other_table_stats = [
        (EVENTS.table, 1, 0, 1, 0, NOON),
        (GKG.table, 0, 0, 0, 0, None),
    ]

    assert_same_rows(
        enforce_retention(store),
        [(MENTIONS.table, 2, 3, 2, 2, NOON - HOUR), *other_table_stats],
    )

    on_disk_df = spark.read.parquet(f"{tmp_path}/{MENTIONS.table}.parquet").select(
        "batch_ts"
    )
    assert_same_rows(on_disk_df, [(NOON - HOUR,), (NOON - QUARTER_HOUR,)])
    files_before = list_data_files(tmp_path)
    assert_same_rows(
        enforce_retention(store),
        [(MENTIONS.table, 2, 0, 2, 0, NOON - HOUR), *other_table_stats],
    )
    assert list_data_files(tmp_path) == files_before


def test_retention_accepts_custom_as_of_and_horizon(spark, tmp_path):
    enforce_retention(
        create_populated_store(spark, tmp_path), as_of=NOON + HOUR, horizon=3 * HOUR
    )
    assert read_mentions(spark, str(tmp_path)).count() == 4


def test_expired_files_from_another_run_are_hidden_and_reported_but_not_deleted(
    spark, tmp_path
):
    create_populated_store(spark, tmp_path)
    files_before = list_data_files(tmp_path)
    store = FeedStore(spark, str(tmp_path))

    expiry = store.expire([MENTIONS.table], NOON - HOUR)
    store.expire([MENTIONS.table], NOON - 2 * DAY)

    assert [Path(partition_dir).name for partition_dir in expiry.left_on_disk] == [
        "slice=20260109120000",
        "slice=20260110104500",
    ]
    assert list_data_files(tmp_path) == files_before
    assert read_mentions(spark, str(tmp_path)).count() == 2


def test_partially_expired_day_partition_from_another_run_is_reported(spark, tmp_path):
    create_populated_store(spark, tmp_path, BY_DAY)
    expiry = FeedStore(spark, str(tmp_path), BY_DAY).expire(
        [MENTIONS.table, EVENTS.table], NOON - HOUR
    )
    assert expiry.left_untrimmed == [
        f"{tmp_path}/{MENTIONS.table}.parquet/batch_date=2026-01-10"
    ]


def test_failed_partition_rewrite_does_not_lose_rows(spark, tmp_path, monkeypatch):
    store = create_populated_store(spark, tmp_path, BY_DAY)
    original_write = DataFrameWriter.parquet

    def fail_store_writes(writer: DataFrameWriter, path: str, **options) -> None:
        if not path.startswith(str(tmp_path)):
            return original_write(writer, path, **options)
        original_write(
            spark.range(1)
            .selectExpr("int(raise_error('disk full'))")
            .write.mode("overwrite"),
            path,
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_store_writes)
    with pytest.raises(Exception, match="disk full"):
        store.expire([MENTIONS.table], NOON - HOUR)
    assert read_mentions(spark, str(tmp_path)).count() == 2


def test_verification_detects_corrupt_data_pages_with_valid_footer(spark, tmp_path):
    files = {
        feed: write_table(
            tmp_path, feed.table, [{"globaleventid": n} for n in range(99)]
        )
        for feed in FEEDS
    }
    # The last column's pages are corrupted on purpose.
    data = files[MENTIONS].read_bytes()
    page_offset = (
        pq.read_metadata(files[MENTIONS]).row_group(0).column(16).data_page_offset
    )
    files[MENTIONS].write_bytes(
        data[:page_offset] + b"\xff" * 20 + data[page_offset + 20 :]
    )
    with pytest.raises(UnreadableTableError, match=MENTIONS.table):
        verify_tables_job(spark, str(tmp_path))


@pytest.mark.parametrize("layout", [BY_SLICE, BY_DAY], ids=lambda layout: layout.column)
def test_partitions_outside_time_range_are_pruned(spark, tmp_path, layout):
    create_populated_store(spark, tmp_path, layout)
    # The previous day's file is corrupted on purpose.
    min(list_data_files(tmp_path / f"{MENTIONS.table}.parquet")).write_text(
        "not Parquet"
    )
    assert (
        read_feed(
            spark,
            str(tmp_path),
            MENTIONS,
            since=NOON - HOUR,
            before=NOON - QUARTER_HOUR,
        ).count()
        == 1
    )
    assert read_feed(
        spark, str(tmp_path), MENTIONS, before=layout.folder_start(NOON - DAY)
    ).isEmpty()
    FeedStore(spark, str(tmp_path), layout).expire([], NOON - HOUR)
    assert read_mentions(spark, str(tmp_path)).count() == 2


def test_compaction_preserves_distinct_rows_and_rewrites_only_selected_days(
    spark, dirty_dir, tmp_path
):
    raw_history_compaction(spark, dirty_dir, str(tmp_path))
    files_before = list_data_files(tmp_path)

    report_df = raw_history_compaction(
        spark, dirty_dir, str(tmp_path), days=[date(2026, 3, 1)]
    )

    assert (
        collect_sorted_rows(report_df.select("batch_date")) == [(date(2026, 3, 1),)] * 3
    )
    assert {file.parent.name for file in files_before ^ list_data_files(tmp_path)} == {
        "batch_date=2026-03-01"
    }
    for feed in FEEDS:
        distinct_rows = run_sql(dirty_dir, f"SELECT DISTINCT * FROM {feed.table}")
        assert_same_rows(read_feed(spark, str(tmp_path), feed), distinct_rows)


@pytest.mark.parametrize("copies", [2, 1000])
def test_compaction_adds_second_shuffle_only_for_heavily_duplicated_rows(
    spark, tmp_path, monkeypatch, capsys, copies
):
    written_dfs = {}
    monkeypatch.setattr(
        FeedStore, "replace", lambda store, table, df: written_dfs.update({table: df})
    )
    rows = [
        {"globaleventid": event_id} for event_id in [*range(1, 4000), *[0] * copies]
    ]
    for feed in FEEDS:
        write_table(tmp_path, feed.table, rows if feed is MENTIONS else [])

    raw_history_compaction(spark, str(tmp_path))

    written_dfs[MENTIONS.table].explain()
    dedup_exchanges = ["hash"] if copies > 2 else []
    assert re.findall(r"Exchange (\w+)partitioning", capsys.readouterr().out) == [
        "range",
        *dedup_exchanges,
    ]
    assert written_dfs[MENTIONS.table].count() == 4000


def test_compaction_distinguishes_duplicates_from_similar_rows(spark, tmp_path):
    columns = ["mentionsourcename", "mentionidentifier", "mentiondoctone"]
    distinct_rows = [
        (None, None, None),
        ("a", None, None),
        (None, "a", None),
        ("", None, math.nan),
        ("A", None, 0.0),
    ]
    rows = [
        dict(zip(columns, row))
        for row in [
            ("A", None, -0.0),
            ("b", None, -0.0),
            *distinct_rows,
            *distinct_rows,
        ]
    ]
    next_day_rows = [
        {"globaleventid": event_id, "batch_ts": NOON + DAY} for event_id in range(4000)
    ]
    for feed in FEEDS:
        write_table(
            tmp_path, feed.table, rows + next_day_rows if feed is MENTIONS else []
        )

    report_df = raw_history_compaction(spark, str(tmp_path), str(tmp_path / "out"))

    assert collect_sorted_rows(report_df.select("rows_before", "rows_after")) == [
        (12, 6),
        (4000, 4000),
    ]
    compacted_df = (
        read_mentions(spark, str(tmp_path / "out"))
        .filter("globaleventid IS NULL")
        .select(*columns)
    )
    assert repr(collect_sorted_rows(compacted_df)) == repr(
        collect_sorted_rows([*distinct_rows, ("b", None, 0.0)])
    )


def test_compaction_refuses_to_overwrite_its_input(spark, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        raw_history_compaction(spark, str(tmp_path), f"file:{tmp_path}/")


def test_paths_not_created_by_current_run_are_not_deleted(spark, tmp_path):
    assert not CreatedPaths(spark).remove(str(tmp_path))
    assert tmp_path.exists()


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with scratch.Scratch(spark, "test") as scratch_space:
        file = Path(
            scratch_space.table(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(scratch.get_shared_folder(spark))
    assert not file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=mock_context
    )
    assert scratch.get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=mock_context))
