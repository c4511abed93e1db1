"""Definitions of the three feeds and explicit schemas for all input tables.

Feed files have no header, so the column order below is part of their format. Schemas are
never inferred: codes such as ``010`` keep their leading zeros, and the country code ``NA`` is not read as null.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A source feed: its short name, its table name, and the name and type of each field in its files."""

    name: str
    table: str
    fields: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        """The stored column names: the feed's fields, followed by the slice timestamp ``batch_ts``."""
        return [name for name, _ in self.fields] + ["batch_ts"]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return (
            ", ".join(f"`{name}` {data_type}" for name, data_type in self.fields)
            + ", batch_ts timestamp_ntz"
        )


def _parse_fields(schema: str) -> tuple[tuple[str, str], ...]:
    return tuple(
        (name, data_type) for name, data_type in map(str.split, schema.split(","))
    )


# The 61 fields of an event record: actors, action, location and date.
EVENT_FIELDS = """
    globaleventid bigint, sqldate int, monthyear int, year int, fractiondate double,
    actor1code string, actor1name string, actor1countrycode string, actor1knowngroupcode string,
    actor1ethniccode string, actor1religion1code string, actor1religion2code string,
    actor1type1code string, actor1type2code string, actor1type3code string,
    actor2code string, actor2name string, actor2countrycode string, actor2knowngroupcode string,
    actor2ethniccode string, actor2religion1code string, actor2religion2code string,
    actor2type1code string, actor2type2code string, actor2type3code string,
    isrootevent int, eventcode string, eventbasecode string, eventrootcode string, quadclass int,
    goldsteinscale double, nummentions int, numsources int, numarticles int, avgtone double,
    actor1geo_type int, actor1geo_fullname string, actor1geo_countrycode string, actor1geo_adm1code string,
    actor1geo_adm2code string, actor1geo_lat double, actor1geo_long double, actor1geo_featureid string,
    actor2geo_type int, actor2geo_fullname string, actor2geo_countrycode string, actor2geo_adm1code string,
    actor2geo_adm2code string, actor2geo_lat double, actor2geo_long double, actor2geo_featureid string,
    actiongeo_type int, actiongeo_fullname string, actiongeo_countrycode string, actiongeo_adm1code string,
    actiongeo_adm2code string, actiongeo_lat double, actiongeo_long double, actiongeo_featureid string,
    dateadded bigint, sourceurl string
"""

# The 16 fields of one mention of an event in an article.
MENTION_FIELDS = """
    globaleventid bigint, eventtimedate bigint, mentiontimedate bigint,
    mentiontype int, mentionsourcename string, mentionidentifier string,
    sentenceid int, actor1charoffset int, actor2charoffset int, actioncharoffset int,
    inrawtext int, confidence int, mentiondoclen int, mentiondoctone double,
    mentiondocoriginalreporter string, mentiondocoriginalsource string
"""

# The 27 fields of an article record: themes, locations and names. Fields after "tone" are only passed through,
# and their names may be offset by one position from those used by other readers of the feed.
ARTICLE_FIELDS = """
    gkgrecordid string, date bigint, sourcecollectionidentifier int, sourcecommonname string,
    documentidentifier string, counts string, v2counts string, themes string, v2themes string,
    locations string, v2locations string, persons string, v2persons string,
    organizations string, v2organizations string, tone string, v2tone string, dates string, gcam string,
    sharingimage string, relatedimages string, socialimageembeds string, socialvideoembeds string,
    quotations string, allnames string, amounts string, translationinfo string
"""

EVENTS = Feed("events", "news_events", _parse_fields(EVENT_FIELDS))
MENTIONS = Feed("mentions", "news_mentions", _parse_fields(MENTION_FIELDS))
GKG = Feed("gkg", "news_gkg", _parse_fields(ARTICLE_FIELDS))
FEEDS = (EVENTS, MENTIONS, GKG)

REGIONS_SCHEMA = "country_code string, region_mundo string"
INDEX_SCHEMA = "fetched_at timestamp_ntz, line string"
DOWNLOADS_SCHEMA = "url string, fetched_at timestamp_ntz, content binary"
