"""Register published results in the Spark catalog so that dashboards can query them with SQL."""

import logging
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from newstide.files import qualified_uri
from newstide.session import map_concurrently
from newstide.sinks.results import ResultSink

log = logging.getLogger(__name__)

CREATED = "created"
KEPT = "kept"
FAILED = "failed"


def register_tables(
    spark: SparkSession, sink: ResultSink, tables: Iterable[str], database: str
) -> dict[str, str]:
    """Register published ``tables`` in ``database`` as external tables and return each table's status.

    The status is ``created`` for a new table, ``kept`` for an existing one (which is refreshed), or ``failed`` if
    it is unreadable or its name is registered for another location. Failures are logged and don't stop other tables.
    """
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )

    def try_register(table: str) -> str:
        try:
            return _register_table(spark, sink, table, f"{database}.{table}")
        except (PySparkException, Py4JJavaError, ValueError) as error:
            log.error("Cannot register %s.%s: %s", database, table, error)
            return FAILED

    tables = list(tables)
    return dict(zip(tables, map_concurrently(spark, try_register, tables)))


def _register_table(
    spark: SparkSession, sink: ResultSink, table: str, qualified_name: str
) -> str:
    options = sink.table_options(table)
    if sink.location:
        options["path"] = qualified_uri(spark, sink.path(table))
    if not spark.catalog.tableExists(qualified_name):
        spark.catalog.createTable(qualified_name, source=sink.format, **options)
        return CREATED
    if sink.location and _get_table_location(spark, qualified_name) != options["path"]:
        raise ValueError("the name is registered for another location")
    spark.catalog.refreshTable(qualified_name)
    return KEPT


def _get_table_location(spark: SparkSession, qualified_name: str) -> str | None:
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": qualified_name}
    )
    location_row = details.filter("col_name = 'Location'").first()
    return location_row and qualified_uri(spark, location_row.data_type)


def get_registered_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Return the non-temporary tables in ``database``, keyed by unqualified name."""
    tables_df = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    ).filter("NOT isTemporary")
    return {
        row.tableName: spark.table(f"{database}.{row.tableName}")
        for row in tables_df.collect()
    }
