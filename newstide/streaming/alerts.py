"""Breaking-news alerts on the mention stream. Input files must arrive in delivery-time order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.files import make_folder
from newstide.functions.stamps import to_date_key, from_zoned
from newstide.operators.grouping import filter_not_null
from newstide.plans.escalation import BREAKING_MIN_MENTIONS
from newstide.scratch import create_scratch_folder
from newstide.sinks.merge import MergedTable, upsert_by
from newstide.sources.schemas import MENTIONS
from newstide.streaming.event_time import ONE_HOUR, with_watermark
from newstide.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    read_feed_stream,
    build_merge_writer,
    run,
)

FINAL_TABLE = "breaking_alerts"
PROVISIONAL_TABLE = "provisional_alerts"
ALERT_KEY = ["globaleventid", "hora"]
ALERT_SCHEMA = "globaleventid bigint, hora timestamp_ntz, menciones_en_hora bigint"


def find_high_volume_hours(mentions_df: DataFrame, threshold: int) -> DataFrame:
    """Return event hours with at least ``threshold`` mentions, with the previous hour's count in ``hour_before``.

    Only mentions within an hour of their delivery time are counted. A two-hour sliding window covers each hour and
    the previous one, replacing a lag. Partial aggregation before the shuffle prevents skew from high-volume
    events, and the watermark evicts the state of inactive events.
    """
    on_time_df = with_watermark(
        filter_not_null(mentions_df, "globaleventid"),
        "mentiontimedate",
        "mentioned",
        ONE_HOUR,
    )
    current_hour_start = F.timestamp_seconds(F.unix_seconds("window.end") - 3600)
    in_current_hour = F.col("mentioned") >= current_hour_start
    return (
        on_time_df.select(
            "globaleventid", F.window("mentioned", "2 hours", "1 hour"), "mentioned"
        )
        .select("globaleventid", "window", in_current_hour.alias("current"))
        .groupBy("globaleventid", "window")
        .agg(
            F.count_if("current").alias("menciones_en_hora"),
            F.count_if(~F.col("current")).alias("hour_before"),
        )
        .filter(F.col("menciones_en_hora") >= threshold)
        .select(
            "globaleventid",
            from_zoned(current_hour_start).alias("hora"),
            "menciones_en_hora",
            "hour_before",
        )
    )


def _upsert_or_retract_alerts(alerts: DataFrame, busy: DataFrame) -> DataFrame:
    merged_df = upsert_by(ALERT_KEY)(alerts.withColumn("hour_before", F.lit(0)), busy)
    return merged_df.filter("hour_before = 0").drop("hour_before")


def stream_breaking_news(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    threshold: int = BREAKING_MIN_MENTIONS,
) -> DataFrame:
    """Emit one alert for each hour in which an event reaches ``threshold`` mentions after an hour with none.

    Once the watermark passes the end of its hour, an alert is appended to ``breaking_alerts`` and never changes. For
    lower latency, it also appears in ``provisional_alerts`` as soon as a batch reaches the threshold; later batches
    update its count there, or retract it if late mentions arrive for the previous hour. Returns the
    final alerts, plus the provisional alerts for windows that are still open.
    """
    output = output or create_scratch_folder(spark, "alerts")
    make_folder(spark, f"{output}/{FINAL_TABLE}")
    month = to_date_key(F.trunc("hora", "month"))
    provisional_table = MergedTable(
        spark, f"{output}/{PROVISIONAL_TABLE}", ALERT_SCHEMA, month
    )
    high_volume_df = find_high_volume_hours(
        read_feed_stream(spark, data_dir, MENTIONS, schedule), threshold
    )
    final_writer = (
        high_volume_df.filter("hour_before = 0")
        .drop("hour_before")
        .writeStream.outputMode("append")
    )
    writers = {
        FINAL_TABLE: final_writer.format("parquet").option(
            "path", f"{output}/{FINAL_TABLE}"
        ),
        PROVISIONAL_TABLE: build_merge_writer(
            high_volume_df, provisional_table, _upsert_or_retract_alerts
        ),
    }
    run(spark, writers, output, schedule, large_state=True)
    final_df = spark.read.schema(ALERT_SCHEMA).parquet(f"{output}/{FINAL_TABLE}")
    return final_df.unionByName(
        provisional_table.read().join(final_df, ALERT_KEY, "left_anti")
    )
