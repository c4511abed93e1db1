"""Parse downloads into typed rows: deduplicate by URL, unzip, then validate and cast each line.

A *file* is one ``url, feed, batch_ts, content`` row per URL; its content is null if that URL has no
valid download.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstide.sources.index import with_slice
from newstide.sources.schemas import FEEDS, Feed
from newstide.sources.unzip import are_intact, unzip_files

# Patterns that non-empty numeric fields must match. A cast alone would also accept ' 7', '7d' or 'NaN'.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
FLOAT_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def validate_downloads(downloads_df: DataFrame) -> DataFrame:
    """Add each download's feed and slice, and set the content of corrupt archives to null."""
    is_intact_udf = F.arrow_udf(are_intact, "boolean")
    return with_slice(downloads_df).withColumn(
        "content", F.when(is_intact_udf("content"), F.col("content"))
    )


def get_latest_files(validated_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest valid download for each URL, with ``extra_aggs`` computed over all of its rows.

    Partial aggregation drops duplicates before the shuffle, so a frequently downloaded URL does not cause skew.
    """
    valid_fetched_at = F.when(F.isnotnull("content"), F.col("fetched_at"))
    return validated_df.groupBy("url", "feed", "batch_ts").agg(
        F.max_by("content", valid_fetched_at).alias("content"), *extra_aggs
    )


def _build_type_check_sql(field: str, data_type: str) -> str:
    cast_sql = f"try_cast({field} AS {data_type})"
    if data_type == "double":
        return f"({field} = '' OR {field} RLIKE r'{FLOAT_PATTERN}' AND abs({cast_sql}) < double('Infinity'))"
    return f"({field} = '' OR {field} RLIKE r'{INTEGER_PATTERN}' AND {cast_sql} IS NOT NULL)"


def _build_reject_reason_sql(feed: Feed) -> str:
    numeric_checks = " AND ".join(
        _build_type_check_sql(f"fields[{position}]", data_type)
        for position, (_, data_type) in enumerate(feed.fields)
        if data_type != "string"
    )
    return (
        f"CASE WHEN size(fields) != {len(feed.fields)} THEN 'field_count' "
        f"WHEN NOT ({numeric_checks}) THEN 'bad_number' END"
    )


def _build_typed_struct_sql(feed: Feed) -> str:
    field_casts = ", ".join(
        f"try_cast(IF(fields[{position}] = '', NULL, fields[{position}]) AS {data_type}) AS `{name}`"
        for position, (name, data_type) in enumerate(feed.fields)
    )
    return f"IF(feed = '{feed.name}' AND line_no > 0 AND reason IS NULL, struct({field_casts}), NULL) AS {feed.name}"


def parse_archives(files_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Unzip, split, validate and cast the files of the given ``feeds`` in one pass.

    Returns one row per non-empty line, plus a line 0 row per file. Valid lines hold their values in a struct
    named after their feed. Invalid lines have a ``reason`` of ``field_count`` or ``bad_number``, and files that
    cannot be read have the reason ``unreadable``.
    """
    lines = files_df.selectExpr(
        "url", "feed", "batch_ts", "content IS NOT NULL AS readable", "content"
    ).mapInArrow(
        unzip_files,
        "url string, feed string, batch_ts timestamp_ntz, readable boolean, line_no bigint, line string",
    )
    feed_cases = " ".join(
        f"WHEN feed = '{feed.name}' THEN {_build_reject_reason_sql(feed)}"
        for feed in feeds
    )
    reason_sql = f"CASE WHEN NOT readable THEN 'unreadable' WHEN line_no = 0 THEN NULL {feed_cases} END"
    # explode(array(...)) evaluates an expression once; filter pushdown would inline a plain column at every use.
    return (
        lines.filter("line_no = 0 OR line != ''")
        .withColumn("fields", F.explode(F.array(F.split("line", "\t"))))
        .withColumn("reason", F.explode(F.array(F.expr(reason_sql))))
        .withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
        .withColumn("field_count", F.array_size("fields"))
        .selectExpr(
            "url",
            "feed",
            "batch_ts",
            "line_no",
            "reason",
            "field_count",
            "line",
            *map(_build_typed_struct_sql, feeds),
        )
    )


def typed_rows(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid rows from :func:`parse_archives`, with its stored columns and the source ``url``."""
    valid_df = lines.filter(
        (F.col("feed") == feed.name) & F.expr("line_no > 0 AND reason IS NULL")
    )
    return valid_df.select(f"{feed.name}.*", "batch_ts", "url")


def rejects(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's rejected rows from :func:`parse_archives`: invalid lines, and unreadable files as line 0."""
    rejected_df = lines.filter((F.col("feed") == feed.name) & F.isnotnull("reason"))
    return rejected_df.select(
        "url", "line_no", "reason", "field_count", "line", "batch_ts"
    )
