"""Stream-stream join of mentions and events. Input files must arrive in delivery order.

Spark buffers rows in the join state until the watermark evicts them.
"""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.files import exists, make_folder, read_text, write_text
from newstide.functions.stamps import epoch_seconds, from_zoned
from newstide.operators.grouping import filter_not_null
from newstide.scratch import create_scratch_folder
from newstide.sources.schemas import EVENTS, MENTIONS
from newstide.sources.tables import read_mentions
from newstide.streaming.event_time import ONE_DAY, with_watermark
from newstide.streaming.runner import AVAILABLE_NOW, Schedule, read_feed_stream, run

log = logging.getLogger(__name__)

NUM_SALTS = 8

# An event is a hot key if its mentions would fill this fraction of a state partition.
HOT_KEY_SHARE = 0.25

# The minimum support that Spark's freqItems accepts.
MIN_SUPPORT = 1e-4


@dataclass(frozen=True)
class Backlog:
    """Skew statistics for stored mentions: up to ``until`` (epoch seconds), only the ``hot`` events can cause skew."""

    until: int
    hot: list[int]


def compute_backlog(mentions: DataFrame) -> Backlog | None:
    """Find the latest delivery time and all hot keys of ``mentions`` in bounded memory, allowing false positives."""
    until = mentions.agg(epoch_seconds(F.max("batch_ts"))).first()[0]
    if until is None:
        return None
    num_partitions = int(mentions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = filter_not_null(mentions, "globaleventid").freqItems(
        ["globaleventid"], max(HOT_KEY_SHARE / num_partitions, MIN_SUPPORT)
    )
    return Backlog(until, hot_keys.first()[0])


def _required_salt_count(
    unix_time: Column, salts: int, backlog: Backlog | None
) -> Column:
    """Return the number of salts for an event's mentions at ``unix_time``. It never decreases over time."""
    if backlog is None:
        return F.lit(salts)
    return F.when(
        (unix_time > backlog.until) | F.col("globaleventid").isin(backlog.hot), salts
    ).otherwise(1)


def first_day_mentions(
    mentions: DataFrame,
    events: DataFrame,
    salts: int = NUM_SALTS,
    backlog: Backlog | None = None,
) -> DataFrame:
    """Join each event row to its mentions 0 to 24 hours later. Supports streaming and batch inputs.

    Adaptive query execution can't split streaming state, so the join key is salted: mentions are spread over ``salts``
    values and the event is replicated for each. Every replica adds a state row, so an event gets a single salt if it
    is not hot in the ``backlog`` and its first day ended within it. The result doesn't depend on the ``backlog``.
    """
    watermarked_mentions = with_watermark(
        filter_not_null(mentions, "globaleventid"),
        "mentiontimedate",
        "mention_ts",
        ONE_DAY,
    )
    watermarked_events = with_watermark(
        filter_not_null(events, "globaleventid"), "dateadded", "event_ts", ONE_DAY
    )
    mention_salt_count = _required_salt_count(
        F.unix_seconds("mention_ts"), salts, backlog
    )
    event_salt_count = _required_salt_count(
        F.unix_seconds("event_ts") + ONE_DAY.total_seconds(), salts, backlog
    )
    salt = F.pmod(
        F.hash(
            "mentiontimedate", "mentionsourcename", "mentionidentifier", "sentenceid"
        ),
        mention_salt_count,
    )
    salted_mentions = watermarked_mentions.select(
        "globaleventid", "mention_ts", "mentionsourcename", salt.alias("salt")
    )
    salted_events = watermarked_events.withColumn("salts", event_salt_count).selectExpr(
        "globaleventid AS event",
        "event_ts",
        "actiongeo_countrycode AS pais",
        "goldsteinscale",
        "explode(sequence(0, salts - 1)) AS offered_to",
    )
    join_condition = """globaleventid = event AND salt = offered_to
        AND mention_ts >= event_ts AND mention_ts <= event_ts + INTERVAL 26 HOURS"""
    # Intervals depend on the session time zone, so the interval only bounds the state; epoch seconds give the exact cutoff.
    in_first_day = (
        F.unix_seconds("mention_ts") - F.unix_seconds("event_ts")
        <= ONE_DAY.total_seconds()
    )
    timestamp_cols = [
        from_zoned(F.col(name)).alias(name) for name in ("event_ts", "mention_ts")
    ]
    joined = salted_mentions.join(salted_events, F.expr(join_condition) & in_first_day)
    return joined.select(
        "globaleventid", *timestamp_cols, "mentionsourcename", "pais", "goldsteinscale"
    )


def _get_initial_backlog(
    spark: SparkSession, data_dir: str, checkpoint: str
) -> Backlog | None:
    """Return the backlog from the first run. It is saved in the checkpoint because the salts of buffered rows depend on it."""
    path = f"{checkpoint}/backlog.json"
    if not exists(spark, f"{checkpoint}/offsets"):
        try:
            mentions = read_mentions(spark, data_dir)
        except SparkRuntimeException as error:
            # A stream can read subdirectories that fail partition discovery in a batch read.
            log.warning(
                "All events are salted, as the mentions can't be counted: %s",
                error.getCondition(),
            )
        else:
            if backlog := compute_backlog(mentions):
                write_text(spark, path, json.dumps(asdict(backlog)))
    return (
        Backlog(**json.loads(read_text(spark, path))) if exists(spark, path) else None
    )


def stream_mentions_with_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Enrich each event's first-day mentions with its country and score, and append them to a table.

    Either side may arrive first. Rows more than a day from their delivery time are filtered out. ``salts`` must
    not change between runs that share an ``output``.
    """
    output = output or create_scratch_folder(spark, "enriched")
    path = f"{output}/first_day_mentions"
    make_folder(spark, path)
    streams = [
        read_feed_stream(spark, data_dir, feed, schedule) for feed in (MENTIONS, EVENTS)
    ]
    backlog = _get_initial_backlog(
        spark, data_dir, f"{output}/_checkpoints/first_day_mentions"
    )
    enriched = first_day_mentions(*streams, salts, backlog)
    writer = enriched.writeStream.format("parquet").option("path", path)
    run(spark, {"first_day_mentions": writer}, output, schedule, large_state=True)
    return spark.read.schema(enriched.schema).parquet(path)
