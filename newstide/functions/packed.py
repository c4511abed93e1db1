"""Parsers for the article feed's semicolon-delimited theme, name and location fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture a location's first '#'-delimited two-letter uppercase code, then consume the rest of the entry.
PLACE_COUNTRY = "#([A-Z]{2})#[^;]*"


def split_packed_list(column: Column | str) -> Column:
    """Split a semicolon-delimited string into its non-empty elements, without trimming or deduplicating."""
    return F.array_remove(F.split(column, ";"), "")


def place_countries(locations: Column | str) -> Column:
    """Extract one country code per entry in a delimited location list, skipping entries without one."""
    return F.regexp_extract_all(locations, F.lit(PLACE_COUNTRY), 1)


def count_occurrences(values: Column | str, value: Column) -> Column:
    """Count the occurrences of ``value`` in an array."""
    return F.size(values) - F.size(F.array_remove(values, value))
