"""Tests for merged tables and the current events and heatmap jobs that write to them."""

import math
import re

import pytest
from pyspark.sql import functions as F

from newstide.jobs.current_events import (
    current_events_table,
    events_upsert,
    merge_events,
)
from newstide.jobs.heatmap import add_increment, read_increment_actions, heatmap_table
from newstide.session import create_local_dataframe
from newstide.sinks import merge
from newstide.sinks.merge import MergedTable, UnfinishedMergeError, accumulate_by
from newstide.sinks.running_counts import RunningCounts
from newstide.sources.schemas import EVENTS
from newstide.sources.tables import read_events
from tests import plain_loader
from tests.support import (
    NOON,
    assert_same_rows,
    list_data_files,
    add_indexed_download,
    make_feed_line,
    make_feed_url,
    make_table_df,
    collect_sorted_rows,
    read_stored_rows,
    write_table,
    make_zip,
)

SCHEMA = "key int, total bigint"
ADDITIVE_MERGE = accumulate_by(["key"], ["total"])


def open_table(spark, table_dir) -> MergedTable:
    return MergedTable(spark, str(table_dir), SCHEMA, F.expr("key div 10"))


def make_unit_rows(spark, *keys):
    return create_local_dataframe(spark, [(key, 1) for key in keys], SCHEMA)


def inject_failure_during_replace(monkeypatch, table_dir) -> None:
    """Simulate a partial write: make the next table write fail with one new data file missing."""
    replace_partitions = merge.replace_partitions

    def fail_after_partial_write(*args) -> None:
        files_before = list_data_files(table_dir)
        replace_partitions(*args)
        min(list_data_files(table_dir) - files_before).unlink()
        monkeypatch.undo()
        raise InterruptedError

    monkeypatch.setattr(merge, "replace_partitions", fail_after_partial_write)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert table.merge("first", make_unit_rows(spark, 1, 11, -11), ADDITIVE_MERGE)
    unaffected_files = list_data_files(tmp_path / "part=0")

    assert table.merge("second", make_unit_rows(spark, 11, 21, -11), ADDITIVE_MERGE)
    assert table.merge("empty", make_unit_rows(spark), ADDITIVE_MERGE)
    assert not open_table(spark, tmp_path).merge(
        "second", make_unit_rows(spark, 11, 21, -11), ADDITIVE_MERGE
    )

    assert_same_rows(table.read(), [(1, 1), (11, 2), (21, 1), (-11, 2)])
    assert collect_sorted_rows(table.read(like=make_unit_rows(spark, 12, 99))) == [
        (11, 2)
    ]
    assert unaffected_files and unaffected_files <= list_data_files(tmp_path)
    assert not list_data_files(tmp_path / "_merges")


def test_merge_can_delete_all_rows_in_partition(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.merge("first", make_unit_rows(spark, 1, 11), ADDITIVE_MERGE)
    table.merge(
        "second",
        make_unit_rows(spark, 11),
        lambda stored_df, changes_df: stored_df.join(changes_df, "key", "left_anti"),
    )
    assert collect_sorted_rows(table.read()) == [(1, 1)]


@pytest.mark.parametrize("earlier", [0, 1])
def test_interrupted_merge_completes_on_retry(spark, tmp_path, monkeypatch, earlier):
    changes_df = make_unit_rows(spark, 1, 11)
    if earlier:
        open_table(spark, tmp_path).merge("earlier", changes_df, ADDITIVE_MERGE)
    inject_failure_during_replace(monkeypatch, tmp_path)
    with pytest.raises(InterruptedError):
        open_table(spark, tmp_path).merge("stopped", changes_df, ADDITIVE_MERGE)

    table = open_table(spark, tmp_path)
    with pytest.raises(UnfinishedMergeError, match="stopped"):
        table.merge("another", changes_df, ADDITIVE_MERGE)
    table.merge("stopped", changes_df, ADDITIVE_MERGE)

    assert collect_sorted_rows(table.read()) == [(1, earlier + 1), (11, earlier + 1)]
    assert table.unfinished() is None


def test_merge_rejects_path_traversal_in_change_name(spark, tmp_path):
    with pytest.raises(ValueError, match="file name"):
        open_table(spark, tmp_path).merge(
            "../elsewhere", make_unit_rows(spark, 1), ADDITIVE_MERGE
        )


def test_running_counts_compact_batches_exactly_once_despite_failure(
    spark, tmp_path, monkeypatch
):
    def open_counts() -> RunningCounts:
        return RunningCounts(
            spark, str(tmp_path), SCHEMA, F.expr("key div 10"), fold_batches=2
        )

    counts = open_counts()
    for batch_id in (0, 0, 1, 1, 2):
        counts.add(batch_id, make_unit_rows(spark, 1, 11))
    assert collect_sorted_rows(counts.read()) == [(1, 3), (11, 3)]
    assert [batch_dir.name for batch_dir in tmp_path.glob("recent/*")] == ["batch=2"]
    inject_failure_during_replace(monkeypatch, tmp_path)
    with pytest.raises(InterruptedError):
        counts.add(3, make_unit_rows(spark, 1))

    open_counts().add(3, make_unit_rows(spark, 1))

    assert collect_sorted_rows(open_counts().parts()) == [(1, 4), (11, 3)]


def test_upsert_merges_newly_stored_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def run_upsert() -> tuple[list[tuple], set[str]]:
        files_before = list_data_files(tmp_path / "out" / "current_events")
        current_rows = collect_sorted_rows(
            events_upsert(spark, str(tmp_path), str(tmp_path / "out"), 10).drop(
                "nummentions"
            )
        )
        return current_rows, {
            file.parent.name
            for file in list_data_files(tmp_path / "out" / "current_events")
            - files_before
        }

    write_table(
        tmp_path,
        EVENTS.table,
        [{"globaleventid": event_id, "dateadded": 5} for event_id in (1, 20)],
    )
    lines = [
        make_feed_line(EVENTS, globaleventid=event_id, dateadded=6)
        for event_id in (20, 40, 41)
    ]
    add_indexed_download(
        tmp_path, make_feed_url(EVENTS, NOON), make_zip("\n".join(lines))
    )
    initial_rows = [
        (1, 5, "kept"),
        (20, 6, "updated"),
        (40, 6, "inserted"),
        (41, 6, "inserted"),
    ]
    assert run_upsert() == (initial_rows, {"part=0", "part=2", "part=4"})
    assert run_upsert() == (initial_rows, set())

    new_rows = [(3, 5), (40, 5), (41, 6)]
    write_table(
        tmp_path,
        EVENTS.table,
        [
            {"globaleventid": event_id, "dateadded": date_added}
            for event_id, date_added in new_rows
        ],
    )

    assert run_upsert() == (
        [*initial_rows[:2], (3, 5, "kept"), (40, 6, "updated"), (41, 6, "kept")],
        {"part=0", "part=4"},
    )


def test_upsert_keeps_latest_row_per_event(spark, data_dir):
    files = [
        file
        for file in plain_loader.load_downloaded_files(data_dir)
        if file.feed is EVENTS
    ]
    incoming = [dict(zip(EVENTS.columns, row)) for file in files for row in file.rows]
    stored = read_stored_rows(data_dir, EVENTS.table)
    stored_ids = {row["globaleventid"] for row in stored}

    def precedence_key(candidate: tuple[dict, bool]) -> list[float]:
        row, is_stored = candidate
        return [
            -math.inf if value is None else value
            for value in (row["dateadded"], is_stored, row["nummentions"])
        ]

    expected = {}
    for row, is_stored in sorted(
        [(row, True) for row in stored] + [(row, False) for row in incoming],
        key=precedence_key,
    ):
        if (event_id := row["globaleventid"]) is not None:
            action = (
                "kept"
                if is_stored
                else "updated" if event_id in stored_ids else "inserted"
            )
            expected[event_id] = (
                event_id,
                row["dateadded"],
                row["nummentions"],
                action,
            )
    assert_same_rows(events_upsert(spark, data_dir), expected.values())


def test_upsert_replaces_whole_rows_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"

    def add_events_download(part: int, *versions: tuple) -> None:
        lines = [
            make_feed_line(
                EVENTS, globaleventid=event_id, dateadded=date_added, sourceurl=url
            )
            for event_id, date_added, url in versions
        ]
        add_indexed_download(
            tmp_path, make_feed_url(EVENTS, NOON, part), make_zip("\n".join(lines))
        )

    write_table(
        tmp_path,
        EVENTS.table,
        [
            {"globaleventid": event_id, "dateadded": 5, "year": 2026}
            for event_id in (1, 2)
        ],
    )
    add_events_download(1, (1, 5, "tie"), (3, 1, "new"))
    events_upsert(spark, str(tmp_path), str(output_dir))
    add_events_download(2, (2, 6, "revised"), (None, 9, "no id"))
    inject_failure_during_replace(monkeypatch, output_dir)
    with pytest.raises(InterruptedError):
        events_upsert(spark, str(tmp_path), str(output_dir))

    events_upsert(spark, str(tmp_path), str(output_dir))

    current_df = current_events_table(spark, str(output_dir)).read()
    assert current_df.columns == [*EVENTS.columns, "action"]
    expected = [
        (1, 2026, None, "kept"),
        (2, None, "revised", "updated"),
        (3, None, "new", "inserted"),
    ]
    assert (
        collect_sorted_rows(
            current_df.select("globaleventid", "year", "sourceurl", "action")
        )
        == expected
    )


@pytest.mark.parametrize("versions", [2, 1000])
def test_upsert_shuffles_stored_rows_once_and_prededuplicates_hot_key(
    spark, tmp_path, monkeypatch, capsys, versions
):
    written_dfs = []
    monkeypatch.setattr(
        merge, "replace_partitions", lambda df, *_: written_dfs.append(df)
    )
    unique_rows = [(event_id, 5) for event_id in range(1, 4000)]
    rows_with_nulls = [(None, 9), (-1, None), (-1, None), (1, None)]
    stored = [
        *unique_rows,
        *rows_with_nulls,
        *((0, date_added) for date_added in range(versions)),
    ]
    write_table(
        tmp_path,
        EVENTS.table,
        [
            {"globaleventid": event_id, "dateadded": date_added}
            for event_id, date_added in stored
        ],
    )
    events_df = read_events(spark, str(tmp_path))

    merge_events(
        current_events_table(spark, str(tmp_path / "out")),
        events_df.limit(0),
        events_df,
    )

    written_dfs[0].explain()
    hot_key_exchanges = ["hash"] if versions > 2 else []
    assert re.findall(r"Exchange (\w+)partitioning", capsys.readouterr().out) == [
        "range",
        *hot_key_exchanges,
    ]
    assert_same_rows(
        written_dfs[0].select("globaleventid", "dateadded"),
        [*unique_rows, (-1, None), (0, versions - 1)],
    )


def test_heatmap_merges_late_events_exactly_once_without_raw_history(spark, tmp_path):
    def add_events(increment_name: str, *rows: tuple) -> None:
        events_df = make_table_df(
            spark, EVENTS.table, "sqldate actiongeo_countrycode goldsteinscale", rows
        )
        add_increment(heatmap_table(spark, str(tmp_path)), increment_name, events_df)

    add_events(
        "base", (20160101, "FR", -1.0), (20160101, "FR", -2.0), (20160101, "NA", -4.0)
    )
    for _ in range(2):
        add_events(
            "late", (20160101, "FR", -9.0), (20160101, "NA", 0.0), (20260101, "", -3.0)
        )

    expected = [(20160101, "FR", -4.0, 3, "updated"), (20160101, "NA", -4.0, 1, "kept")]
    cells_df = read_increment_actions(heatmap_table(spark, str(tmp_path)), "late")
    assert_same_rows(cells_df, [*expected, (20260101, "", -3.0, 1, "inserted")])
