"""Additive event measures (tallies), the input to all analyses by day and country.

Tallies can be summed at any grain without changing their columns. A single analysis reads them directly from
:func:`compute_event_tallies` and aggregates once. A job that runs several analyses pre-aggregates them with
:func:`roll_up`, so that the events are scanned only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.stamps import parse_date_key
from newstide.operators.grouping import filter_not_null, sum_by
from newstide.sources.tables import read_events

# Count column -> (event predicate, {sum column: expression summed over the matching events}).
MEASURES = {
    "events": ("true", {}),
    "scored": ("goldsteinscale IS NOT NULL", {}),
    "conflicts": ("goldsteinscale < 0", {"conflict_score": "goldsteinscale"}),
    "covered": ("nummentions IS NOT NULL", {"mentions": "nummentions"}),
    "toned": ("avgtone IS NOT NULL", {"tone": "avgtone"}),
    "rated": (
        "avgtone IS NOT NULL AND goldsteinscale IS NOT NULL",
        {"rated_tone": "avgtone", "rated_conflicts": "int(goldsteinscale < 0)"},
    ),
}
GROUP_KEYS = ("fecha", "pais")


def compute_event_tallies(events: DataFrame) -> DataFrame:
    """Return each event's date (``fecha``), country (``pais``) and contribution to every measure."""
    select_exprs = ["sqldate AS fecha", "actiongeo_countrycode AS pais"]
    for count_column, (condition, sum_exprs) in MEASURES.items():
        # Use a cast for the count: Spark supports predicate pushdown through a cast, but not through an IF.
        select_exprs.append(f"int({condition}) AS {count_column}")
        select_exprs.extend(
            f"IF({condition}, {expr}, NULL) AS {name}"
            for name, expr in sum_exprs.items()
        )
    return events.selectExpr(*select_exprs)


def read_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tallies of the stored events."""
    return compute_event_tallies(read_events(spark, data_dir))


def roll_up(tallies: DataFrame) -> DataFrame:
    """Sum tallies to one row per day and country."""
    return sum_by(
        tallies,
        GROUP_KEYS,
        *(column for column in tallies.columns if column not in GROUP_KEYS),
    )


def filter_contributing_tallies(
    tallies: DataFrame, count_column: str, *keys: str
) -> DataFrame:
    """Keep the tallies where ``count_column`` is positive and all ``keys`` are non-null."""
    return filter_not_null(tallies, *keys).filter(F.col(count_column) > 0)


def with_epoch_day(daily_df: DataFrame) -> DataFrame:
    """Add ``day`` (days since the Unix epoch), dropping rows where ``fecha`` is not a valid date."""
    return filter_not_null(
        daily_df.withColumn("day", F.unix_date(parse_date_key("fecha"))), "day"
    )
