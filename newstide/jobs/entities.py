"""Flatten the articles' delimited entity lists into one typed table, so consumers don't have to parse strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstide.functions.packed import split_packed_list, place_countries
from newstide.functions.stamps import parse_timestamp
from newstide.scratch import create_scratch_folder
from newstide.sinks.results import ResultSink
from newstide.sources.archives import FLOAT_PATTERN
from newstide.sources.tables import read_articles

ENTITIES_TABLE = "article_entities"

# Maps each entity kind to its source column.
ENTITY_COLUMNS = {
    "theme": "themes",
    "person": "persons",
    "organization": "organizations",
    "location": "locations",
}


def _parse_numeric_field(column: Column | str, separator: str, position: int) -> Column:
    """Parse one field of a delimited string as a double, or return null if it is not a plain, finite number."""
    field = F.get(F.split(column, separator), position)
    number = field.try_cast("double")
    return F.when(field.rlike(FLOAT_PATTERN) & (F.abs(number) < float("inf")), number)


def article_entities(articles: DataFrame) -> DataFrame:
    """Explode the entity lists into one row per non-empty item, with its raw value and 1-based ``position``.

    Records are deduplicated before exploding. Missing or malformed attributes are null.
    """
    article_ts = parse_timestamp("date").alias("article_ts")
    tone = _parse_numeric_field("tone", ",", 0).alias("article_tone")
    records = articles.select(
        "gkgrecordid", *ENTITY_COLUMNS.values(), article_ts, "sourcecommonname", tone
    ).distinct()
    lists = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), F.col(name).alias("packed"))
            for kind, name in ENTITY_COLUMNS.items()
        )
    )
    location = F.when(F.col("kind") == "location", F.col("value"))
    return (
        records.select(
            "gkgrecordid",
            "article_ts",
            "sourcecommonname",
            "article_tone",
            F.inline(lists),
        )
        .select(
            "*", F.posexplode(split_packed_list("packed")).alias("position", "value")
        )
        .select(
            "gkgrecordid",
            "kind",
            (F.col("position") + 1).alias("position"),
            "value",
            F.get(place_countries(location), 0).alias("country_code"),
            _parse_numeric_field(location, "#", 4).alias("latitude"),
            _parse_numeric_field(location, "#", 5).alias("longitude"),
            "article_ts",
            "sourcecommonname",
            "article_tone",
        )
    )


def article_entities_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the themes, persons, organizations and locations of all articles to one table and return it."""
    sink = ResultSink(output or create_scratch_folder(spark, "entities"))
    entities = article_entities(read_articles(spark, data_dir))
    sink.write(ENTITIES_TABLE, entities)
    return sink.read(spark, ENTITIES_TABLE, entities.schema)
