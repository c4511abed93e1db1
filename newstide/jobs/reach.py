"""Long-term reach, rolled up from compact daily summaries that are retained after the raw mentions expire.

Distinct counts are not additive, but their sketches are mergeable: an outlet that reports on several days
is counted once for the month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.stamps import timestamp_to_date_key
from newstide.functions.stats import distinct_sketch, estimate_distinct_count
from newstide.plans.coverage import with_hashed_outlets
from newstide.plans.escalation import filter_valid_mentions
from newstide.scratch import create_scratch_folder
from newstide.sinks.merge import MergedTable, accumulate_by, month_of
from newstide.sources.tables import read_mentions


def daily_reach_table(spark: SparkSession, base_dir: str) -> MergedTable:
    """Open the daily summary table: a mention count plus distinct-count sketches of outlets and events."""
    schema = "day int, mentions bigint, outlets binary, events binary"
    return MergedTable(spark, f"{base_dir}/daily_reach", schema, month_of("day"))


def add_mentions(table: MergedTable, increment_id: str, mentions: DataFrame) -> None:
    """Merge ``mentions`` into the daily summaries, unless ``increment_id`` was already applied."""
    summaries = (
        with_hashed_outlets(filter_valid_mentions(mentions))
        .groupBy(timestamp_to_date_key("mentiontimedate").alias("day"))
        .agg(
            F.count("*").alias("mentions"),
            distinct_sketch("mentionsourcename").alias("outlets"),
            distinct_sketch("globaleventid").alias("events"),
        )
    )
    table.merge(
        increment_id,
        summaries,
        accumulate_by(["day"], ["mentions"], ["outlets", "events"]),
    )


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Return mention counts and approximate distinct outlet and event counts by day, by month and overall."""
    periods_expr = "stack(3, 'day', string(day), 'month', string(day div 100), 'all', 'all') AS (level, period)"
    return (
        summaries.selectExpr(periods_expr, "mentions", "outlets", "events")
        .groupBy("level", "period")
        .agg(
            F.sum("mentions").alias("total_menciones"),
            estimate_distinct_count("outlets").alias("medios_distintos"),
            estimate_distinct_count("events").alias("total_eventos"),
        )
    )


def source_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored mentions by day and roll them up into daily, monthly and all-time reach estimates."""
    table = daily_reach_table(spark, create_scratch_folder(spark, "reach"))
    add_mentions(table, "stored", read_mentions(spark, data_dir))
    return reach_by_period(table.read())
