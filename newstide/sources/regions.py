"""The manually maintained lookup table that maps two-letter country codes to world regions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.session import create_local_dataframe
from newstide.sources.schemas import REGIONS_SCHEMA

UNCLASSIFIED = "No clasificada"

# Read values verbatim: whitespace is preserved, "" is an empty string, and a missing value is null.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MAX_CODES_IN_ERROR = 20


class DuplicateCodesError(ValueError):
    """The region lookup table has duplicate country codes, so a join would overcount their events."""


def read_region_csv(
    spark: SparkSession,
    path: str,
    keep_duplicates: bool = False,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the region lookup table from a CSV file with the header ``country_code,region_mundo``.

    ``overrides`` maps a code to a single region that replaces all of its rows. Any remaining duplicate code
    raises :class:`DuplicateCodesError`, unless ``keep_duplicates`` is set, in which case it counts once per row.
    """
    reader = spark.read.schema(REGIONS_SCHEMA).options(
        **CSV_OPTIONS, nullValue="\0", enforceSchema=False
    )
    regions_df = reader.csv(path)
    if overrides:
        unchanged_df = regions_df.filter(
            F.isnull("country_code") | ~F.col("country_code").isin(*overrides)
        )
        regions_df = unchanged_df.unionByName(
            create_local_dataframe(spark, overrides.items(), REGIONS_SCHEMA)
        )
    if not keep_duplicates:
        require_unique_codes(regions_df)
    return regions_df


def require_unique_codes(regions_df: DataFrame) -> None:
    """Raise :class:`DuplicateCodesError` if a country code appears more than once."""
    duplicates_df = (
        regions_df.groupBy("country_code")
        .count()
        .filter("count > 1")
        .orderBy("country_code")
    )
    codes = [row.country_code for row in duplicates_df.take(MAX_CODES_IN_ERROR)]
    if codes:
        raise DuplicateCodesError(f"Listed more than once in the region list: {codes}")


def with_region(df: DataFrame, regions_df: DataFrame, country_column: str) -> DataFrame:
    """Add ``region_mundo`` with a left join on ``country_column``; duplicate codes produce one row per match.

    Spark auto-broadcasts the lookup table based on its file size, so ``df`` is not shuffled.
    """
    lookup_df = regions_df.select(
        F.col("country_code").alias(country_column), "region_mundo"
    )
    return df.join(lookup_df, country_column, "left").fillna(
        {"region_mundo": UNCLASSIFIED}
    )
