"""Read index files and archives staged by a downloader, using the schemas of the corresponding tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.stamps import from_zoned

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _fetched_at() -> Column:
    return from_zoned(F.col("_metadata.file_modification_time")).alias("fetched_at")


def read_index_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved copies of the index file as ``fetched_at, line``."""
    return spark.read.text(path).select(_fetched_at(), F.col("value").alias("line"))


def as_downloads(archives_df: DataFrame, base_url: str) -> DataFrame:
    """Convert binary files to ``url, fetched_at, content``, building the URL from ``base_url`` and the file name."""
    url = F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("_metadata.file_name"))
    return archives_df.select(url.alias("url"), _fetched_at(), "content")


def read_archive_files(spark: SparkSession, folder: str, base_url: str) -> DataFrame:
    """Recursively read the archives in a folder and convert them with :func:`as_downloads`."""
    return as_downloads(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder),
        base_url,
    )
