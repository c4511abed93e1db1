"""Data quality checks that find feed, download and region records that analyses would drop or miscount."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstide.functions.codes import is_place_country
from newstide.functions.stamps import (
    parse_date_key,
    delivery_date,
    epoch_seconds,
    from_epoch_seconds,
    is_valid_timestamp,
    seconds_between,
    parse_timestamp,
)
from newstide.operators.grouping import (
    count_by,
    union_table_reports,
    filter_not_null,
    union_all,
)
from newstide.operators.profiling import count_violations, profile_columns
from newstide.operators.ranking import compute_percentiles
from newstide.operators.timeline import find_gaps
from newstide.sources.index import parse_index, with_feed
from newstide.sources.schemas import EVENTS, GKG, MENTIONS
from newstide.sources.tables import (
    read_downloads,
    read_events,
    read_feeds,
    read_index,
    read_mentions,
)

SLICE_SECONDS = 15 * 60

UNIQUE_ID_COLUMNS = {EVENTS.table: "globaleventid", GKG.table: "gkgrecordid"}


def _build_expectations() -> dict[str, dict[str, Column]]:
    """Return each feed's validation rules, mapping violation names to the conditions valid rows must satisfy."""
    return {
        EVENTS.table: {
            "bad_day": parse_date_key("sqldate").isNotNull(),
            "bad_score": F.col("goldsteinscale").between(-10, 10),
            "bad_quadclass": F.col("quadclass").between(1, 4),
            "bad_country": is_place_country(F.col("actiongeo_countrycode")),
        },
        MENTIONS.table: {
            "no_event_id": F.isnotnull("globaleventid"),
            "bad_time": is_valid_timestamp("mentiontimedate"),
        },
        GKG.table: {"bad_time": is_valid_timestamp("date")},
    }


def count_rule_violations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each validation rule, in one scan per feed."""
    expectations = _build_expectations()
    return union_all(
        count_violations(df, expectations[table], UNIQUE_ID_COLUMNS.get(table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, df in feeds.items()
    )


def count_daily_deliveries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's rows and distinct ``slices`` per batch date."""
    return (
        union_table_reports(feeds, lambda df: df.select("batch_ts"))
        .groupBy("table_name", delivery_date())
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch_ts").alias("slices"),
        )
    )


def find_missing_slices(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of missing 15-minute slices between each feed's first and last batch."""
    slice_index = F.floor(epoch_seconds(F.col("batch_ts")) / SLICE_SECONDS).alias(
        "quarter"
    )
    loaded_slices = union_table_reports(
        feeds, lambda df: df.select(slice_index)
    ).distinct()
    return find_gaps(loaded_slices, ["table_name"], "quarter").select(
        "table_name",
        from_epoch_seconds(F.col("first_silent") * SLICE_SECONDS).alias("gap_start"),
        from_epoch_seconds(F.col("last_silent") * SLICE_SECONDS).alias("gap_end"),
        F.expr("last_silent - first_silent + 1 AS missing_slices"),
    )


def count_mentions_by_join_status(mentions: DataFrame, events: DataFrame) -> DataFrame:
    """Count mentions per batch date by join status: null event ID, orphaned, arrived before the event, or matched."""
    mention_counts = count_by(mentions, ["globaleventid", "batch_ts"], "mentions")
    event_arrivals = events.groupBy("globaleventid").agg(
        F.min("batch_ts").alias("event_arrived")
    )
    join_status = (
        F.when(F.isnull("globaleventid"), "without_id")
        .when(F.isnull("event_arrived"), "orphaned")
        .when(F.col("batch_ts") < F.col("event_arrived"), "before_event")
        .otherwise("matched")
    )
    status_counts = (
        F.sum(F.when(F.col("fate") == status, F.col("mentions")).otherwise(0)).alias(
            status
        )
        for status in ("without_id", "orphaned", "before_event", "matched")
    )
    orphaned_id = F.when(F.col("fate") == "orphaned", F.col("globaleventid"))
    return (
        mention_counts.join(event_arrivals, "globaleventid", "left")
        .withColumn("fate", join_status)
        .groupBy(delivery_date())
        .agg(*status_counts, F.count_distinct(orphaned_id).alias("orphaned_events"))
    )


def compute_delivery_delays(mentions: DataFrame) -> DataFrame:
    """Return the median, p95, p99 and max delay in minutes per batch date, for mentions with a valid timestamp."""
    delay_minutes = F.ceil(
        seconds_between(parse_timestamp("mentiontimedate"), F.col("batch_ts")) / 60
    ).alias("minutes")
    histogram = count_by(
        mentions.filter(is_valid_timestamp("mentiontimedate")),
        [delivery_date(), delay_minutes],
        "mentions",
    )
    percentiles = {
        "median_minutes": 50,
        "p95_minutes": 95,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    return compute_percentiles(
        histogram, "batch_date", "minutes", "mentions", percentiles
    )


def find_event_revisions(events: DataFrame) -> DataFrame:
    """Return the version history of events published more than once, with the changes between versions.

    An event's rows with the same ``dateadded`` are deduplicated by most mentions, then highest tone.
    """
    max_metrics = F.max(F.struct("nummentions", "avgtone")).alias("fullest")
    versions = (
        events.groupBy("globaleventid", "dateadded")
        .agg(max_metrics)
        .select("*", "fullest.*")
    )
    version_window = Window.partitionBy("globaleventid").orderBy("dateadded")
    history = versions.select(
        "globaleventid",
        F.row_number().over(version_window).alias("version"),
        "dateadded",
        F.lead("dateadded").over(version_window).alias("superseded_at"),
        "nummentions",
        "avgtone",
        (
            F.col("nummentions").cast("bigint")
            - F.lag("nummentions").over(version_window)
        ).alias("mentions_change"),
        (F.col("avgtone") - F.lag("avgtone").over(version_window)).alias("tone_change"),
    )
    return history.filter("version > 1 OR superseded_at IS NOT NULL")


def audit_checksums(index: DataFrame, downloads: DataFrame) -> DataFrame:
    """Label each download ``ok``, ``mismatch`` or ``unlisted``, and add listed URLs with no download as ``missing``.

    Sizes and checksums are computed before the joins, so file contents are never shuffled.
    """
    index_entries = parse_index(index)
    expected_checksums = index_entries.selectExpr(
        "url", "size AS actual_size", "md5 AS actual_md5", "'ok' AS agreed"
    ).distinct()
    listed_urls = index_entries.select("url").distinct()
    actual_checksums = downloads.selectExpr(
        "url",
        "fetched_at",
        "bigint(length(content)) AS actual_size",
        "md5(content) AS actual_md5",
    )
    audited_downloads = (
        actual_checksums.join(
            expected_checksums, ["url", "actual_size", "actual_md5"], "left"
        )
        .join(listed_urls.selectExpr("url", "'mismatch' AS announced"), "url", "left")
        .selectExpr(
            *actual_checksums.columns,
            "coalesce(agreed, announced, 'unlisted') AS status"
        )
    )
    missing_urls = listed_urls.join(
        downloads.select("url").distinct(), "url", "left_anti"
    )
    return audited_downloads.unionByName(
        missing_urls.selectExpr("url", "'missing' AS status"), allowMissingColumns=True
    )


def audit_regions(regions: DataFrame, events: DataFrame) -> DataFrame:
    """Label each country code ``unlisted``, ``malformed``, ``duplicate`` or ``ok``, and add its event count."""
    region_names = F.array_join(
        F.sort_array(F.collect_set(F.nullif("region_mundo", F.lit("")))), "|"
    )
    listed_countries = regions.groupBy("country_code").agg(
        F.count("*").alias("listings"),
        F.nullif(region_names, F.lit("")).alias("regions"),
    )
    event_countries = filter_not_null(events, "actiongeo_countrycode").selectExpr(
        "actiongeo_countrycode AS country_code"
    )
    status = (
        F.when(F.col("listings") == 0, "unlisted")
        .when(
            F.isnull("country_code") | ~is_place_country(F.col("country_code")),
            "malformed",
        )
        .when(F.col("listings") > 1, "duplicate")
        .otherwise("ok")
    )
    return (
        listed_countries.join(
            count_by(event_countries, ["country_code"], "event_count"),
            "country_code",
            "full",
        )
        .fillna(0, ["listings", "event_count"])
        .withColumn("status", status)
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows with an invalid date, timestamp, score, quad class, country or ID."""
    return count_rule_violations(read_feeds(spark, data_dir))


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of 15-minute slices that were not loaded because of outages."""
    return find_missing_slices(read_feeds(spark, data_dir))


def orphan_mentions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions per batch date that have no matching event or arrived before it."""
    return count_mentions_by_join_status(
        read_mentions(spark, data_dir), read_events(spark, data_dir)
    )


def mention_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mention delivery delay percentiles, for tuning watermarks and the retention period."""
    return compute_delivery_delays(read_mentions(spark, data_dir))


def event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of events revised upstream, which analyses count more than once."""
    return find_event_revisions(read_events(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and approximate distinct count of every feed column."""
    return union_table_reports(read_feeds(spark, data_dir), profile_columns)


def feed_index_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files listed in the index and the feed each belongs to."""
    return with_feed(parse_index(read_index(spark, data_dir)))


def archive_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate download sizes and checksums against the index, and report missing downloads."""
    return audit_checksums(read_index(spark, data_dir), read_downloads(spark, data_dir))
