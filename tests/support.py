"""Helpers for building small test tables and comparing results."""

import io
import math
import os
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newstide.sources.schemas import (
    DOWNLOADS_SCHEMA,
    FEEDS,
    INDEX_SCHEMA,
    MENTIONS,
    REGIONS_SCHEMA,
    Feed,
)

SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    "country_regions": REGIONS_SCHEMA,
    "feed_index": INDEX_SCHEMA,
    "feed_archives": DOWNLOADS_SCHEMA,
}
FILE_KINDS = {"events": "export.CSV", "mentions": "mentions.CSV", "gkg": "gkg.csv"}

NOON = datetime(2026, 1, 10, 12)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_numeric_timestamp(timestamp: datetime) -> int:
    return int(f"{timestamp:%Y%m%d%H%M%S}")


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the full schema. ``batch_ts`` and ``fetched_at`` default to NOON, other columns to null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    return pa.Table.from_pylist(
        [{"batch_ts": NOON, "fetched_at": NOON, **row} for row in rows], schema
    )


def make_table_df(
    spark: SparkSession, table: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with the table's full schema from values for the space-separated ``columns``."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return spark.createDataFrame(make_arrow_table(table, records), SCHEMAS[table])


def write_table(data_dir: Path, table: str, rows: Iterable[Mapping]) -> Path:
    """Append a Parquet file to the table directory, with a later modification time than the existing files."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file = table_dir / f"drop-{file_index}.parquet"
    pq.write_table(make_arrow_table(table, rows), file)
    os.utime(file, (file.stat().st_atime, file.stat().st_mtime + file_index))
    return file


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_zip(*members: str | bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, member in enumerate(members):
            archive.writestr(zipfile.ZipInfo(f"member-{index}.csv"), member, method)
    return buffer.getvalue()


def make_feed_line(feed: Feed, **values) -> str:
    return "\t".join(
        "" if values.get(name) is None else str(values[name]) for name, _ in feed.fields
    )


def make_feed_url(feed: Feed, batch_ts: datetime, part: int = 1) -> str:
    return f"http://news.example/{to_numeric_timestamp(batch_ts)}.{part:06d}.{FILE_KINDS[feed.name]}.zip"


def make_mentions_archive(*event_ids) -> bytes:
    return make_zip(
        "\n".join(
            make_feed_line(MENTIONS, globaleventid=event_id) for event_id in event_ids
        )
    )


def add_indexed_download(
    data_dir: Path, url: str, content: bytes, attempt: int = 0
) -> None:
    """Append an entry for ``url`` to ``feed_index`` and its content to ``feed_archives``."""
    write_table(data_dir, "feed_index", [{"line": f"{len(content)} 0 {url}"}])
    write_table(
        data_dir,
        "feed_archives",
        [{"url": url, "fetched_at": NOON + attempt * QUARTER_HOUR, "content": content}],
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as sorted tuples, comparing floats last so the order is robust to rounding error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows, including duplicates, in any order and with a tolerance for doubles."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert left == right or all(
            _close(*values) for values in zip(left, right, strict=True)
        ), (left, right)


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_estimates(estimate: int, exact_count: int, tolerance: float) -> None:
    assert abs(estimate - exact_count) <= max(2, tolerance * exact_count)
    assert (estimate == 0) == (exact_count == 0)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_data_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark gives each file it writes a unique name, so rewrites appear as new paths."""
    return {path for path in directory.rglob("*.parquet") if path.is_file()}
