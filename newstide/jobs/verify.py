"""Data directory health check: verify that the three feeds are readable and report their schemas and row counts."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from newstide.operators.profiling import describe_tables
from newstide.plans.exploration import distinct_country_codes
from newstide.scratch import create_scratch_folder
from newstide.session import create_local_dataframe, map_concurrently
from newstide.sinks.results import ResultSink
from newstide.sources.schemas import EVENTS, FEEDS, Feed
from newstide.sources.tables import read_feed, table_path, filter_unexpired

COUNTRY_CODES_TABLE = "action_country_codes"


class UnreadableTableError(RuntimeError):
    """Raised when a feed is missing from the data directory or can't be read."""


def _read_with_stored_schema(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read a feed with the schema inferred from its files, or with the declared schema if it has no files yet."""
    try:
        return filter_unexpired(
            spark.read.parquet(table_path(data_dir, feed.table)), data_dir
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_feed(spark, data_dir, feed)


def verify_tables_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each feed's stored columns and types, with its row count.

    The distinct country codes in the events are written to the ``action_country_codes`` table in ``output``.
    Every value is decoded; a missing or corrupt feed raises :class:`UnreadableTableError` with the table name.
    """
    sink = ResultSink(output or create_scratch_folder(spark, "verify"))

    def verify_feed(feed: Feed) -> tuple[DataFrame, int]:
        try:
            df = _read_with_stored_schema(spark, data_dir, feed)
            # Force a full scan, since count() alone would only read the Parquet footers.
            df.write.format("noop").mode("append").save()
            if feed is EVENTS:
                sink.write(COUNTRY_CODES_TABLE, distinct_country_codes(spark, data_dir))
            return df, df.count()
        except (PySparkException, Py4JJavaError) as error:
            raise UnreadableTableError(
                f"Table {feed.table} in {data_dir} is missing or unreadable."
            ) from error

    tables = [feed.table for feed in FEEDS]
    dfs, counts = zip(*map_concurrently(spark, verify_feed, FEEDS))
    row_counts = create_local_dataframe(
        spark, zip(tables, counts), "table_name string, row_count bigint"
    )
    return describe_tables(dict(zip(tables, dfs)), row_counts)
