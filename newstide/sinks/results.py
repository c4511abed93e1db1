"""Sink for publishing results to files in any format, or to a database through a Spark connector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ResultSink:
    """A sink that stores one table per result.

    File formats require a ``location``, under which each table gets a folder. Connectors require ``table_option``,
    the option that specifies the table name, such as ``dbtable`` or ``collection``. ``options`` are passed through
    to the reader and writer; they are excluded from the repr because they may contain credentials.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str | None = None

    def __post_init__(self) -> None:
        if bool(self.location) == bool(self.table_option):
            raise ValueError(
                "A sink needs either a location or the option that names its tables."
            )

    def path(self, table: str) -> str | None:
        """Return a table's path, or None if the sink is not file-based."""
        if not table.isidentifier():
            raise ValueError(f"Not a table name: {table!r}")
        return f"{self.location}/{table}" if self.location else None

    def table_options(self, table: str) -> dict[str, str]:
        """Return the reader and writer options for a table."""
        target_option = (
            {self.table_option: table}
            if self.table_option
            else {"path": self.path(table)}
        )
        return {**self.options, **target_option}

    def write(
        self,
        table: str,
        rows: DataFrame,
        lookup_keys: Sequence[str] = (),
        across_files: bool = True,
    ) -> None:
        """Overwrite a table with ``rows``.

        Sorting by ``lookup_keys`` enables data skipping: each row group covers a narrow key range, so lookups can
        prune row groups by their statistics. ``across_files`` sorts globally so that whole files can be skipped too,
        at the cost of a shuffle that is not worthwhile for tables with only a few files.
        """
        if lookup_keys:
            rows = (
                rows.orderBy(*lookup_keys)
                if across_files
                else rows.sortWithinPartitions(*lookup_keys)
            )
        rows.write.format(self.format).options(**self.table_options(table)).mode(
            "overwrite"
        ).save()

    def read(
        self, spark: SparkSession, table: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a published table. Untyped formats, such as CSV, require a ``schema``."""
        read_schema = schema if self.location else None
        return spark.read.load(
            format=self.format, schema=read_schema, **self.table_options(table)
        )
