"""Parse the source's index file, which lists the files of each slice as ``size md5 url`` lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstide.functions.stamps import parse_timestamp

# (substring, feed name) pairs matched against the lowercased URL; the first match takes precedence.
FEED_ROUTES = (
    (".export.", "events"),
    ("events", "events"),
    ("gkg", "gkg"),
    ("mentions", "mentions"),
)


def feed_name_from_url(url: Column | str) -> Column:
    """Return the feed name for a URL, or null if no feed matches."""
    return F.coalesce(
        *(
            F.when(F.lower(url).contains(substring), feed)
            for substring, feed in FEED_ROUTES
        )
    )


def parse_index(index_df: DataFrame) -> DataFrame:
    """Parse the index lines that have exactly three fields into ``fetched_at, size, md5, url``.

    The digest is lowercased, and a size that is not a non-negative integer becomes null.
    """
    tokens = F.regexp_extract_all("line", F.lit(r"[^ \t]+"), 0)
    size, digest, url = (F.get(tokens, position) for position in range(3))
    return index_df.filter(F.size(tokens) == 3).select(
        "fetched_at",
        F.when(size.rlike(r"\A[0-9]+\z"), size.try_cast("bigint")).alias("size"),
        F.lower(digest).alias("md5"),
        url.alias("url"),
    )


def with_feed(files_df: DataFrame) -> DataFrame:
    """Derive ``feed`` from ``url`` and drop files that match no feed."""
    return files_df.withColumn("feed", feed_name_from_url("url")).filter(
        F.isnotnull("feed")
    )


def with_slice(files_df: DataFrame) -> DataFrame:
    """Add ``feed`` and ``batch_ts``, the file name's timestamp prefix; drop files that lack either."""
    timestamp_prefix = F.regexp_extract(
        F.substring_index("url", "/", -1), r"\A([0-9]{14})(?![0-9])", 1
    )
    return (
        with_feed(files_df)
        .withColumn("batch_ts", timestamp_prefix.try_cast("bigint"))
        .withColumn("batch_ts", parse_timestamp("batch_ts"))
        .filter(F.isnotnull("batch_ts"))
    )
