"""Tests for loading zipped feed downloads into typed tables and quarantining invalid input."""

import random
import zipfile
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newstide.jobs import load
from newstide.sinks.feed_store import FeedStore
from newstide.sources import unzip
from newstide.sources.schemas import EVENTS, FEEDS, GKG, MENTIONS
from newstide.sources.tables import read_events, read_feed, read_mentions
from tests import plain_loader
from tests.dirty_data import NUMERIC_FIELD_VALUES
from tests.support import (
    NOON,
    QUARTER_HOUR,
    assert_same_rows,
    list_data_files,
    add_indexed_download,
    make_feed_line,
    make_feed_url,
    make_mentions_archive,
    collect_sorted_rows,
    settings,
    write_table,
    make_zip,
)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_declared_schema_matches_parquet_schema(spark, sample_dir, feed):
    assert (
        read_feed(spark, sample_dir, feed).dtypes
        == spark.read.parquet(f"{sample_dir}/{feed.table}.parquet").dtypes
    )


def test_load_job_writes_and_reports_indexed_files(spark, data_dir, tmp_path):
    files = plain_loader.load_indexed_files(data_dir)
    counts_by_slice = defaultdict(list)
    for file in files:
        counts = (file.readable, not file.readable, len(file.rows), len(file.rejected))
        counts_by_slice[file.feed.name, file.batch_ts].append(counts)

    report_df = load.feed_load_job(spark, data_dir, str(tmp_path))

    assert_same_rows(
        report_df,
        [(*key, *map(sum, zip(*counts))) for key, counts in counts_by_slice.items()],
    )
    for feed in FEEDS:
        expected = [row for file in files if file.feed is feed for row in file.rows]
        assert_same_rows(read_feed(spark, str(tmp_path), feed), expected)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (load.load_events_feed, EVENTS),
        (load.load_mentions_feed, MENTIONS),
        (load.load_gkg_feed, GKG),
    ],
)
def test_loads_single_feed_without_index(spark, data_dir, job, feed):
    expected = [
        row
        for file in plain_loader.load_downloaded_files(data_dir)
        if file.feed is feed
        for row in file.rows
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_quarantines_rejected_lines_and_unreadable_files(spark, data_dir):
    files = plain_loader.load_downloaded_files(data_dir)
    rejected = [line for file in files for line in file.rejected]
    unreadable = [
        (file.url, 0, file.feed.name, "unreadable", None, None)
        for file in files
        if not file.readable
    ]
    assert_same_rows(load.feed_rejected_lines(spark, data_dir), rejected + unreadable)


def test_numeric_columns_accept_only_well_formed_values_in_range(spark, tmp_path):
    columns = ("quadclass", "dateadded", "avgtone")
    cases = [(column, raw) for column in columns for raw in NUMERIC_FIELD_VALUES]
    lines = [
        make_feed_line(EVENTS, actor1name=column, actor2name=raw, **{column: raw})
        for column, raw in cases
    ]
    add_indexed_download(
        tmp_path, make_feed_url(EVENTS, NOON), make_zip("\n".join(lines))
    )

    loaded = collect_sorted_rows(
        load.load_events_feed(spark, str(tmp_path)).select("actor1name", "actor2name")
    )

    accepted = {
        column: {raw for name, raw in loaded if name == column} for column in columns
    }
    assert accepted["quadclass"] == {
        "+7",
        "-0",
        "007",
        "2147483647",
        "-2147483648",
        "0" * 30 + "7",
    }
    assert accepted["dateadded"] == accepted["quadclass"] | {"2147483648"}
    assert accepted["avgtone"] == accepted["dateadded"] | {
        "7.0",
        "7e2",
        "7E-2",
        "9223372036854775808",
    }


def test_loads_string_values_verbatim(spark, tmp_path):
    values = {
        "eventcode": "010",
        "actiongeo_countrycode": "NA",
        "actor1name": ' "Ñu ',
        "actor2name": "null",
    }
    add_indexed_download(
        tmp_path,
        make_feed_url(EVENTS, NOON),
        make_zip(make_feed_line(EVENTS, **values)),
    )
    load.feed_load_job(spark, str(tmp_path), str(tmp_path / "raw"))
    loaded_df = read_events(spark, str(tmp_path / "raw")).select(*values, "actor1code")
    assert collect_sorted_rows(loaded_df) == [(*values.values(), None)]


def test_rerun_overwrites_only_reloaded_slices(spark, tmp_path):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    raw_dir = tmp_path / "raw"
    unchanged_url, corrected_url, emptied_url = (
        make_feed_url(MENTIONS, NOON + offset * QUARTER_HOUR) for offset in range(3)
    )
    for url, content in (
        (unchanged_url, make_mentions_archive(1)),
        (corrected_url, make_mentions_archive(2, "x")),
        (emptied_url, make_mentions_archive(3)),
    ):
        add_indexed_download(first_dir, url, content)
    add_indexed_download(second_dir, corrected_url, make_mentions_archive(20, 21))
    add_indexed_download(second_dir, emptied_url, make_mentions_archive())
    load.feed_load_job(spark, str(first_dir), str(raw_dir))
    noon_files = list_data_files(
        raw_dir / "news_mentions.parquet" / "slice=20260110120000"
    )

    for _ in range(2):
        report_df = load.feed_load_job(spark, str(second_dir), str(raw_dir))
        assert_same_rows(
            report_df.drop("feed"),
            [(NOON + QUARTER_HOUR, 1, 0, 2, 0), (NOON + 2 * QUARTER_HOUR, 1, 0, 0, 0)],
        )
        assert_same_rows(
            read_mentions(spark, str(raw_dir)).select("globaleventid"),
            [(1,), (20,), (21,)],
        )
    assert noon_files and noon_files <= list_data_files(raw_dir)
    assert load.read_quarantine(FeedStore(spark, str(raw_dir))).isEmpty()


def test_loads_latest_intact_download(spark, tmp_path):
    url = make_feed_url(MENTIONS, NOON)
    # The last download is deliberately truncated.
    for attempt, content in enumerate(
        [
            make_mentions_archive(1),
            make_mentions_archive(2),
            make_mentions_archive(3)[:-5],
        ]
    ):
        add_indexed_download(tmp_path, url, content, attempt)
    assert collect_sorted_rows(
        load.load_mentions_feed(spark, str(tmp_path)).select("globaleventid")
    ) == [(2,)]


def test_large_slice_is_split_across_tasks(spark, tmp_path):
    rng = random.Random(3)
    downloads = [
        {
            "url": make_feed_url(MENTIONS, NOON, part),
            "content": make_mentions_archive(*rng.sample(range(2**60), 50)),
        }
        for part in range(40)
    ]
    write_table(tmp_path, "feed_archives", downloads)
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, small_partition_conf):
        loaded_df = load.load_mentions_feed(spark, str(tmp_path), str(tmp_path / "raw"))
    assert loaded_df.count() == 40 * 50
    assert len(list_data_files(tmp_path / "raw" / "news_mentions.parquet")) >= 4


def collect_unzipped_lines(*archives):
    batch = pa.record_batch(
        {"file": range(len(archives)), "content": pa.array(archives, pa.binary())}
    )
    return [
        tuple(row.values())
        for line_batch in unzip.unzip_lines([batch])
        for row in line_batch.to_pylist()
    ]


def test_unzip_preserves_lines_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(unzip, "BLOCK_BYTES", 3)
    lines = collect_unzipped_lines(
        make_zip("añ\r\n\nab\r\na\rb\nlast\r"), make_zip(""), make_zip("one\n")
    )
    assert lines == [
        (0, 1, "añ"),
        (0, 2, ""),
        (0, 3, "ab"),
        (0, 4, "a\rb"),
        (0, 5, "last\r"),
        (2, 1, "one"),
    ]


@given(
    st.data(),
    st.sampled_from([zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]),
)
def test_archive_corruption_is_detected_or_leaves_lines_unchanged(data, method):
    # Deliberately corrupt up to three bytes of the archive.
    content = bytearray(make_zip("first line\nsecond line\n", method=method))
    for _ in range(data.draw(st.integers(1, 3))):
        content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
            st.integers(0, 255)
        )
    if unzip.are_intact(pa.array([bytes(content)]))[0].as_py():
        assert collect_unzipped_lines(bytes(content)) == [
            (0, 1, "first line"),
            (0, 2, "second line"),
        ]
