"""Tests for streaming jobs across arbitrary micro-batch boundaries, including crash recovery from checkpoints."""

import logging
import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from newstide.jobs.analytics import analytics_job
from newstide.queries import QUERIES, load_reference_sql
from newstide.sinks.feed_store import EXPIRED_ON_DISK_FILE, FeedStore
from newstide.sources.schemas import EVENTS, FEEDS, MENTIONS
from newstide.sources.tables import read_feed, read_mentions
from newstide.streaming import alerts, cycle, enrichment, events, ingest, mentions
from newstide.streaming.runner import LARGE_STATE_CONFIG, Schedule
from tests import plain_loader
from tests.dirty_data import generate_dirty_tables
from tests.exact_counts import assert_diversity
from tests.support import (
    DAY,
    HOUR,
    NOON,
    QUARTER_HOUR,
    assert_same_rows,
    list_data_files,
    add_indexed_download,
    make_feed_url,
    make_mentions_archive,
    collect_sorted_rows,
    run_sql,
    to_numeric_timestamp,
    read_stored_rows,
    write_table,
    make_zip,
)

ONE_FILE_PER_BATCH = Schedule(files_per_batch=1)
SECOND = timedelta(seconds=1)


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restart(spark, job, base_dir: Path, tables: dict[str, list[dict]]):
    """Split each table into three files, simulate a crash after the first, and restart the job to process the rest."""
    source_dir = base_dir / "source"
    output_dir = base_dir / "output"
    write_table(
        source_dir, "country_regions", generate_dirty_tables()["country_regions"]
    )
    for chunk_index in range(3):
        for table, rows in tables.items():
            write_table(
                source_dir,
                table,
                rows[len(rows) * chunk_index // 3 : len(rows) * (chunk_index + 1) // 3],
            )
        if chunk_index == 0:
            job(spark, str(source_dir), str(output_dir), ONE_FILE_PER_BATCH)
            delete_last_commits(output_dir)
    return job(spark, str(source_dir), str(output_dir), ONE_FILE_PER_BATCH), str(
        source_dir
    )


def get_rows_in_delivery_order() -> dict[str, list[dict]]:
    tables = generate_dirty_tables()
    return {
        feed.table: sorted(tables[feed.table], key=lambda row: row["batch_ts"])
        for feed in FEEDS
    }


def make_mention(event_id: int, mention_ts, batch_ts=None, **extra_fields) -> dict:
    return {
        "globaleventid": event_id,
        "mentiontimedate": to_numeric_timestamp(mention_ts),
        "batch_ts": batch_ts or mention_ts,
        **extra_fields,
    }


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name.startswith("stream_") and load_reference_sql(name)
    ],
)
def test_restarted_stream_matches_reference_sql(spark, tmp_path, name):
    result_df, source_dir = run_with_restart(
        spark, QUERIES[name], tmp_path, get_rows_in_delivery_order()
    )
    assert_same_rows(result_df, run_sql(source_dir, load_reference_sql(name)))


def test_restarted_diversity_stream_counts_every_pair_once(spark, tmp_path):
    rows_by_table = get_rows_in_delivery_order()
    write_table(tmp_path / "source", EVENTS.table, rows_by_table.pop(EVENTS.table))
    result_df, source_dir = run_with_restart(
        spark, mentions.stream_source_diversity, tmp_path, rows_by_table
    )
    assert_diversity(result_df, source_dir, per_day=True)


def test_ingest_preserves_rows_and_is_idempotent_on_restart(spark, dirty_dir, tmp_path):
    for _ in range(2):
        ingest.stream_feed_ingest(spark, dirty_dir, str(tmp_path))
    for feed in FEEDS:
        expected = [
            tuple(row.values()) for row in read_stored_rows(dirty_dir, feed.table)
        ]
        assert_same_rows(read_feed(spark, str(tmp_path), feed), expected)


def test_streams_can_be_chained(spark, tmp_path):
    for rows in (
        [make_mention(1, NOON)] * 2,
        [make_mention(1, NOON), make_mention(1, NOON + QUARTER_HOUR, NOON + DAY)],
    ):
        for feed in FEEDS:
            write_table(tmp_path, feed.table, rows)
        ingest.stream_feed_ingest(spark, str(tmp_path), f"{tmp_path}/all")
        ingest.stream_replay_dedup(spark, f"{tmp_path}/all", f"{tmp_path}/distinct")
        hourly_df = mentions.stream_hourly_mentions(
            spark, f"{tmp_path}/distinct", f"{tmp_path}/hourly"
        )
    assert collect_sorted_rows(hourly_df) == [(1, NOON, 2)]


def test_small_live_table_has_one_file_per_partition(spark, dirty_dir, tmp_path):
    events.stream_conflict_heatmap(spark, dirty_dir, str(tmp_path))
    files = list_data_files(tmp_path)
    assert len(files) == len({file.parent for file in files})


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    for feed in FEEDS:
        write_table(tmp_path, feed.table, [{}])
    ingest.stream_feed_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    os.utime(write_table(tmp_path, MENTIONS.table, [{}]), (10**9, 10**9))
    ingest.stream_feed_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert read_mentions(spark, str(tmp_path / "out")).count() == 2


def test_late_and_invalid_time_mentions_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        make_mention(1, NOON - HOUR, NOON),
        make_mention(2, NOON - HOUR - SECOND, NOON),
        {"globaleventid": 3},
    ]
    write_table(tmp_path, MENTIONS.table, rows)
    ingest.stream_late_mentions(spark, str(tmp_path), str(tmp_path / "out"))
    on_time_df = spark.read.parquet(f"{tmp_path}/out/{ingest.ON_TIME_TABLE}.parquet")
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/{ingest.SET_ASIDE_TABLE}.parquet"
    )
    assert collect_sorted_rows(on_time_df.select("globaleventid", "event_time")) == [
        (1, NOON - HOUR)
    ]
    assert collect_sorted_rows(quarantined_df.select("globaleventid", "reason")) == [
        (2, "late"),
        (3, "invalid_time"),
    ]


def test_file_replayed_a_year_later_is_deduplicated(spark, tmp_path):
    original_rows = [
        make_mention(1, NOON),
        make_mention(1, NOON),
        {"globaleventid": None},
    ]
    for rows in (original_rows, [make_mention(2, NOON + 365 * DAY)], original_rows):
        write_table(tmp_path, MENTIONS.table, rows)
        deduplicated_df = ingest.stream_replay_dedup(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_same_rows(deduplicated_df.select("globaleventid"), [(1,), (2,), (None,)])


def test_country_reenters_ranking_with_cumulative_count(spark, tmp_path):
    def publish(*country_codes: str) -> dict:
        write_table(
            tmp_path,
            EVENTS.table,
            [
                {"sqldate": 20160101, "actiongeo_countrycode": code}
                for code in country_codes
            ],
        )
        ranked_df = events.stream_top_countries_publish(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return {
            country: (count, rank)
            for _, country, count, rank in collect_sorted_rows(ranked_df)
        }

    assert publish("Z") == {"Z": (1, 1)}
    assert set(publish(*"ABCDEFGHIJ")) == set("ABCDEFGHIJ")
    assert publish("Z") == {
        "Z": (2, 1),
        **{code: (1, rank) for rank, code in enumerate("ABCDEFGHI", start=2)},
    }


def test_alerts_emit_immediately_finalize_once_and_evict_inactive_state(
    spark, tmp_path
):
    def process_mentions(*rows: dict) -> list[tuple]:
        write_table(tmp_path, MENTIONS.table, rows)
        return collect_sorted_rows(
            alerts.stream_breaking_news(
                spark, str(tmp_path), str(tmp_path / "out"), threshold=3
            )
        )

    def read_final_alerts() -> list[tuple]:
        return collect_sorted_rows(
            spark.read.schema(alerts.ALERT_SCHEMA).parquet(
                f"{tmp_path}/out/{alerts.FINAL_TABLE}"
            )
        )

    assert process_mentions(
        *[make_mention(1, NOON), make_mention(2, NOON)] * 3, make_mention(3, NOON)
    ) == [(1, NOON, 3), (2, NOON, 3)]
    assert read_final_alerts() == []
    late_mention = make_mention(1, NOON - QUARTER_HOUR, NOON + HOUR)
    on_time_mention = make_mention(2, NOON - QUARTER_HOUR, NOON + QUARTER_HOUR)
    assert process_mentions(
        late_mention,
        on_time_mention,
        make_mention(1, NOON + QUARTER_HOUR),
        make_mention(4, NOON + DAY),
    ) == [(1, NOON, 4)]
    assert (
        process_mentions(make_mention(4, NOON + DAY))
        == read_final_alerts()
        == [(1, NOON, 4)]
    )
    delete_last_commits(tmp_path / "out")
    assert (
        process_mentions(make_mention(1, NOON - QUARTER_HOUR), make_mention(1, NOON))
        == read_final_alerts()
        == [(1, NOON, 4)]
    )
    for table in (alerts.FINAL_TABLE, alerts.PROVISIONAL_TABLE):
        state_df = spark.read.format("statestore").load(
            f"{tmp_path}/out/_checkpoints/{table}"
        )
        assert collect_sorted_rows(state_df.select("key.globaleventid").distinct()) == [
            (4,)
        ]


def test_hourly_counts_are_written_incrementally_and_windows_are_readable_between_batches(
    spark, tmp_path
):
    for batch_ts in (NOON + batch_index * QUARTER_HOUR for batch_index in range(10)):
        late_mention = make_mention(0, NOON - DAY, batch_ts)
        write_table(
            tmp_path,
            MENTIONS.table,
            [
                late_mention,
                *(make_mention(event_id, batch_ts) for event_id in range(50)),
            ],
        )
    output_dir = tmp_path / "out"
    seen_files = set()
    written_row_counts = []
    max_window_counts = []

    def record_batch_metrics() -> None:
        written_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in list_data_files(output_dir) - seen_files
            )
        )
        seen_files.update(list_data_files(output_dir))
        max_window_counts.append(
            mentions.read_sliding_windows(spark, str(output_dir), NOON)
            .agg({"menciones_24h": "max"})
            .first()[0]
        )

    mentions.stream_hourly_mentions(
        spark, str(tmp_path), str(output_dir), ONE_FILE_PER_BATCH, record_batch_metrics
    )

    assert (written_row_counts, max_window_counts) == ([51] * 10, list(range(1, 11)))
    assert_same_rows(
        mentions.stream_sliding_24h(spark, str(tmp_path), str(output_dir)),
        spark.table(mentions.WINDOWS_VIEW),
    )


def test_rows_dropped_by_watermark_log_warning(spark, tmp_path, caplog):
    for batch_ts in (NOON + DAY, NOON + DAY, NOON):
        write_table(tmp_path, MENTIONS.table, [make_mention(1, batch_ts)])
    with caplog.at_level(logging.WARNING):
        alerts.stream_breaking_news(spark, str(tmp_path), schedule=ONE_FILE_PER_BATCH)
    assert "out of delivery order" in caplog.text
    assert not any(spark.conf.get(key, None) for key in LARGE_STATE_CONFIG)


def read_buffered_mentions(spark, output_dir: Path):
    return spark.read.format("statestore").load(
        f"{output_dir}/_checkpoints/first_day_mentions", joinSide="left"
    )


def test_join_buffers_both_sides_and_evicts_expired_state(spark, tmp_path):
    def make_event(event_id: int, published_ts, batch_ts) -> dict:
        return {
            "globaleventid": event_id,
            "dateadded": to_numeric_timestamp(published_ts),
            "batch_ts": batch_ts,
        }

    later_ts = NOON + 9 * DAY
    batches = [
        (
            [
                make_mention(1, NOON, NOON - DAY),
                make_mention(1, NOON - SECOND, NOON - DAY),
            ],
            [make_event(2, NOON, NOON - DAY)],
        ),
        (
            [make_mention(3, NOON + 3 * DAY, NOON + 2 * DAY)],
            [make_event(1, NOON, NOON + DAY)],
        ),
        ([], [make_event(4, NOON + 2 * DAY, NOON + 2 * DAY)]),
        (
            [
                make_mention(2, NOON + DAY + offset, NOON + 2 * DAY)
                for offset in (0 * SECOND, SECOND)
            ],
            [],
        ),
        ([make_mention(8, later_ts)], [make_event(9, later_ts, later_ts)]),
        ([make_mention(8, later_ts)], []),
    ]
    for mention_rows, event_rows in batches:
        write_table(tmp_path, MENTIONS.table, mention_rows)
        write_table(tmp_path, EVENTS.table, event_rows)

    joined_df = enrichment.stream_mentions_with_events(
        spark, str(tmp_path), str(tmp_path / "out"), ONE_FILE_PER_BATCH
    )

    assert collect_sorted_rows(joined_df.select("globaleventid", "mention_ts")) == [
        (1, NOON),
        (2, NOON + DAY),
    ]
    assert collect_sorted_rows(
        read_buffered_mentions(spark, tmp_path / "out").select("value.globaleventid")
    ) == [(8,), (8,)]
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/out/_checkpoints/first_day_mentions", joinSide="right"
    )
    assert collect_sorted_rows(state_df.select("value.event").distinct()) == [(9,)]


def test_join_distributes_hot_key_state_across_partitions(spark, tmp_path):
    write_table(
        tmp_path,
        MENTIONS.table,
        [make_mention(1, NOON, mentionidentifier=str(n)) for n in range(1000)],
    )
    write_table(
        tmp_path,
        EVENTS.table,
        [{"globaleventid": 1, "dateadded": to_numeric_timestamp(NOON)}],
    )
    assert (
        enrichment.stream_mentions_with_events(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        == 1000
    )
    partition_counts = collect_sorted_rows(
        read_buffered_mentions(spark, tmp_path / "out").groupBy("partition_id").count()
    )
    assert max(count for _, count in partition_counts) < 500


def test_cold_backlog_events_are_not_salted_and_still_match_later_mentions(
    spark, tmp_path, monkeypatch
):
    def make_mentions(event_id: int, mention_ts, count: int) -> list[dict]:
        return [
            make_mention(event_id, mention_ts, NOON + DAY, sentenceid=i)
            for i in range(count)
        ]

    def assert_join_matches_sql() -> None:
        joined_df = enrichment.stream_mentions_with_events(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_same_rows(
            joined_df,
            run_sql(tmp_path, load_reference_sql("stream_mentions_with_events")),
        )

    monkeypatch.setattr(enrichment, "MIN_SUPPORT", 1.0)
    hot_id, cold_id, active_id, late_id = 1, 2, 3, 4
    publish_times = {hot_id: NOON, cold_id: NOON, active_id: NOON + SECOND}
    write_table(
        tmp_path,
        EVENTS.table,
        [
            {"globaleventid": event_id, "dateadded": to_numeric_timestamp(ts)}
            for event_id, ts in publish_times.items()
        ],
    )
    for event_id, count in {
        hot_id: 40,
        cold_id: 10,
        active_id: 10,
        late_id: 10,
    }.items():
        write_table(
            tmp_path, MENTIONS.table, make_mentions(event_id, NOON + DAY, count)
        )
    assert_join_matches_sql()
    write_table(
        tmp_path,
        EVENTS.table,
        [{"globaleventid": late_id, "dateadded": to_numeric_timestamp(NOON)}],
    )
    write_table(
        tmp_path,
        MENTIONS.table,
        make_mentions(cold_id, NOON + DAY, 90)
        + make_mentions(active_id, NOON + DAY + SECOND, 9),
    )
    assert_join_matches_sql()

    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/out/_checkpoints/first_day_mentions", joinSide="right"
    )
    replica_counts = dict(collect_sorted_rows(state_df.groupBy("value.event").count()))
    assert replica_counts == {
        hot_id: enrichment.NUM_SALTS,
        cold_id: 1,
        active_id: enrichment.NUM_SALTS,
        late_id: 1,
    }


def test_join_with_backlog_matches_reference_sql_on_dirty_and_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(enrichment, "MIN_SUPPORT", 1.0)
    duplicated_rows = {
        table: [row for row in rows for _ in range(2)]
        for table, rows in get_rows_in_delivery_order().items()
    }
    joined_df, source_dir = run_with_restart(
        spark, enrichment.stream_mentions_with_events, tmp_path, duplicated_rows
    )
    assert_same_rows(
        joined_df,
        run_sql(source_dir, load_reference_sql("stream_mentions_with_events")),
    )


def test_join_started_without_backlog_keeps_all_matches_across_restarts(
    spark, tmp_path, monkeypatch
):
    write_table(tmp_path, EVENTS.table, [])
    monkeypatch.setattr(enrichment, "MIN_SUPPORT", 1.0)
    for rows in (
        [],
        [make_mention(1 + i % 2, NOON, NOON + DAY, sentenceid=i) for i in range(21)],
    ):
        write_table(tmp_path, MENTIONS.table, rows)
        enrichment.stream_mentions_with_events(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    write_table(
        tmp_path,
        EVENTS.table,
        [{"globaleventid": 2, "dateadded": to_numeric_timestamp(NOON)}],
    )
    assert (
        enrichment.stream_mentions_with_events(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count()
        == 10
    )


def test_join_reads_subdirectories_with_mixed_partition_layouts(spark, tmp_path):
    for subdir in ("slice=1", "restored/batch_date=2026-01-10"):
        write_table(
            tmp_path / f"{MENTIONS.table}.parquet" / subdir,
            MENTIONS.table,
            [make_mention(1, NOON)],
        )
    write_table(
        tmp_path,
        EVENTS.table,
        [{"globaleventid": 1, "dateadded": to_numeric_timestamp(NOON)}],
    )
    assert enrichment.stream_mentions_with_events(spark, str(tmp_path)).count() == 2


def test_join_retains_state_while_other_feed_lags(spark, tmp_path):
    for days in (0, 9, 8):
        write_table(tmp_path, MENTIONS.table, [make_mention(days, NOON + days * DAY)])
        write_table(
            tmp_path,
            EVENTS.table,
            [{"globaleventid": 8 - days, "dateadded": to_numeric_timestamp(NOON)}],
        )
    joined_df = enrichment.stream_mentions_with_events(
        spark, str(tmp_path), schedule=ONE_FILE_PER_BATCH
    )
    assert collect_sorted_rows(joined_df.select("globaleventid", "mention_ts")) == [
        (0, NOON)
    ]


@pytest.mark.parametrize("newest_first", [False, True])
def test_cycle_retains_last_hour_regardless_of_arrival_order(
    spark, tmp_path, newest_first
):
    downloads = sorted(
        generate_dirty_tables()["feed_archives"],
        key=lambda row: row["fetched_at"],
        reverse=newest_first,
    )

    report_df, source_dir = run_with_restart(
        spark, cycle.feed_cycle_job, tmp_path, {"feed_archives": downloads}
    )

    files = [
        file
        for file in plain_loader.filter_last_hour(
            plain_loader.load_downloaded_files(source_dir)
        )
        if file.rows
    ]
    assert_same_rows(report_df, plain_loader.count_by_slice(files))
    for feed in FEEDS:
        expected = [row for file in files if file.feed is feed for row in file.rows]
        assert_same_rows(read_feed(spark, str(tmp_path / "output"), feed), expected)


@pytest.mark.parametrize("data_dir", ["sample", "empty"], indirect=True)
def test_cycle_drains_backlog(spark, data_dir):
    files = [
        file
        for file in plain_loader.filter_last_hour(
            plain_loader.load_downloaded_files(data_dir)
        )
        if file.rows
    ]
    assert_same_rows(
        cycle.feed_cycle_job(spark, data_dir), plain_loader.count_by_slice(files)
    )


def test_cycle_deletes_expired_slices_and_does_not_recreate_them(spark, tmp_path):
    add_indexed_download(
        tmp_path, make_feed_url(MENTIONS, NOON), make_mentions_archive(1)
    )
    add_indexed_download(
        tmp_path, make_feed_url(EVENTS, NOON + HOUR + QUARTER_HOUR), make_zip("")
    )
    late_downloads = [
        {
            "url": make_feed_url(MENTIONS, batch_ts, 2),
            "content": make_mentions_archive(2),
        }
        for batch_ts in (NOON, NOON + QUARTER_HOUR)
    ]
    write_table(tmp_path, "feed_archives", late_downloads)
    store = FeedStore(spark, str(tmp_path / "raw"))
    snapshots = []

    def record_snapshot() -> None:
        snapshots.append(
            collect_sorted_rows(read_mentions(spark, store.root).select("batch_ts"))
        )

    cycle.run_cycle(
        str(tmp_path), store, ONE_FILE_PER_BATCH, after_load=record_snapshot
    )

    assert snapshots == [[(NOON,)], [], [(NOON + QUARTER_HOUR,)]]
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("raw/news_mentions.parquet/slice=*")
    ] == ["slice=20260110121500"]


def test_cycle_reports_expired_slices_from_previous_run(spark, tmp_path):
    for batch_ts in (NOON, NOON + 3 * HOUR):
        add_indexed_download(
            tmp_path, make_feed_url(MENTIONS, batch_ts), make_mentions_archive(1)
        )
        report_df = cycle.feed_cycle_job(spark, str(tmp_path), str(tmp_path / "raw"))
    assert collect_sorted_rows(report_df) == [("mentions", NOON + 3 * HOUR, 1, 1)]
    expired_paths = {
        f"{tmp_path}/raw/{table}.parquet/slice=20260110120000"
        for table in ("live_downloads", MENTIONS.table)
    }
    assert (
        set((tmp_path / "raw" / EXPIRED_ON_DISK_FILE).read_text().split())
        == expired_paths
    )


def test_failed_publish_is_retried_without_new_downloads(
    spark, tiny_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="not callable"):
        patch.setattr(cycle, "publish_results", None)
        cycle.cycle_to_results_job(spark, tiny_dir, str(tmp_path))
    report_rows = collect_sorted_rows(
        cycle.cycle_to_results_job(spark, tiny_dir, str(tmp_path))
    )
    files = plain_loader.filter_last_hour(plain_loader.load_downloaded_files(tiny_dir))
    for feed in FEEDS:
        rows = [
            dict(zip(feed.columns, row))
            for file in files
            if file.feed is feed
            for row in file.rows
        ]
        write_table(tmp_path / "plain", feed.table, rows)
    write_table(
        tmp_path / "plain",
        "country_regions",
        read_stored_rows(tiny_dir, "country_regions"),
    )
    assert report_rows == collect_sorted_rows(
        analytics_job(spark, str(tmp_path / "plain"))
    ) and any(count for _, count, _ in report_rows)


def test_scheduled_job_processes_new_files_and_propagates_errors(spark, tmp_path):
    add_indexed_download(
        tmp_path, make_feed_url(MENTIONS, NOON), make_mentions_archive(1)
    )
    store = FeedStore(spark, str(tmp_path / "raw"))

    def add_download_then_fail() -> None:
        if read_mentions(spark, store.root).count() == 2:
            raise RuntimeError("seen both files")
        add_indexed_download(
            tmp_path, make_feed_url(MENTIONS, NOON, 2), make_mentions_archive(2)
        )

    with pytest.raises(Exception, match="seen both files"):
        cycle.run_cycle(
            str(tmp_path),
            store,
            Schedule("1 second"),
            after_load=add_download_then_fail,
        )
