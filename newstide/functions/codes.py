"""Reference codes for the event feed and related column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Actor types in the interaction matrix: government, military, rebels, opposition, police, media,
# business, civilians and non-governmental organizations.
ACTOR_TYPES = ("GOV", "MIL", "REB", "OPP", "COP", "MED", "BUS", "CVL", "NGO")

# The twenty CAMEO event root codes, zero-padded to two digits.
ROOT_CODES = tuple(f"{root:02d}" for root in range(1, 21))

# Labels for the four QuadClass interaction types.
QUADCLASS_LABELS = {
    1: "Verbal Cooperation",
    2: "Material Cooperation",
    3: "Verbal Conflict",
    4: "Material Conflict",
}

# Three-letter actor country codes by world region, with a fallback label for unmapped codes.
ACTOR_REGIONS = {
    "Norte/Centroamérica y Caribe": "USA CAN MEX GTM HND SLV NIC CRI PAN CUB DOM HTI JAM",
    "Sudamérica": "BRA ARG CHL COL PER VEN ECU BOL PRY URY",
    "Europa": "GBR FRA DEU ESP ITA PRT NLD BEL CHE AUT POL UKR RUS SWE NOR FIN DNK",
    "Asia": "CHN JPN KOR PRK IND PAK BGD IDN PHL VNM THA MYS SGP",
    "Medio Oriente": "IRN IRQ ISR PSE JOR LBN SYR SAU YEM ARE QAT KWT OMN TUR",
    "África": "ZAF NGA KEN ETH EGY SDN SSD MAR DZA TUN GHA UGA TZA COD CMR",
    "Oceanía": "AUS NZL FJI PNG",
}
OTHER_ACTOR_REGION = "Otra/No clasificada"

# Relationship types between countries.
DIPLOMATIC, HOSTILE = "diplomatica", "conflicto"

# Event id ranges are assigned round-robin to a fixed number of buckets.
IDS_PER_RANGE = 10_000_000
ID_BUCKETS = 1024


def translate(code: Column, labels: Mapping) -> Column:
    """Look up the label for ``code`` in a small static mapping, returning null if it is unmapped."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values()))), code
    )


def actor_region(country_code: Column) -> Column:
    """Map an actor's three-letter country code to its world region."""
    region_cases = [
        F.when(country_code.isin(codes.split()), region)
        for region, codes in ACTOR_REGIONS.items()
    ]
    return F.coalesce(*region_cases, F.lit(OTHER_ACTOR_REGION))


def event_bucket(
    ids_per_range: int = IDS_PER_RANGE, num_buckets: int = ID_BUCKETS
) -> Column:
    """Return the bucket for an event id. Ids increase over time, so each batch touches few buckets."""
    return F.expr(f"pmod(globaleventid div {ids_per_range}, {num_buckets})")


def is_place_country(code: Column) -> Column:
    """Check whether ``code`` matches the location country code format: exactly two uppercase letters."""
    return code.rlike(r"\A[A-Z]{2}\z")


def is_conflict() -> Column:
    """Check whether the Goldstein score is negative. Zero counts as cooperation; a null score returns null."""
    return F.col("goldsteinscale") < 0


def is_international() -> Column:
    """Check whether the two actors have different country codes, returning null if either is null."""
    return F.col("actor1countrycode") != F.col("actor2countrycode")
