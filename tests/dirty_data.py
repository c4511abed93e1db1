"""Small test tables with many invalid and edge-case values. All names, URLs and corrupt files are synthetic."""

import hashlib
import random
from datetime import datetime, timedelta

from newstide.sources.schemas import EVENTS, FEEDS, GKG, MENTIONS, Feed
from tests.support import make_feed_line, make_feed_url, to_numeric_timestamp, make_zip

# The ten days span a month boundary and the session time zone's DST transition on 8 March, which skips an hour.
START = datetime(2026, 2, 27)
NUM_SLICES = 10 * 96
DST_GAP_HOUR = datetime(2026, 3, 8, 2)

HOT_EVENT_ID = 2**40
EVENT_IDS = [
    HOT_EVENT_ID,
    2**63 - 1,
    -(2**63),
    -7,
    0,
    *range(5_000_000_001, 5_000_000_090),
]

INVALID_TIMESTAMPS = [
    None,
    0,
    -20260301120000,
    2026030112000,
    202603011200000,
    20260230120000,
    20261301120000,
    20260300120000,
    20260301240000,
    20260301126000,
    20260301120060,
    21000229120000,
    2**63 - 1,
]
EDGE_CASE_TIMESTAMPS = [20240229235959, 19691231235959, 15821010120000, 10000102000000]
EDGE_CASE_DATES = [
    None,
    0,
    -20260301,
    202603,
    20260230,
    20261301,
    2**31 - 1,
    20160229,
    20251231,
    20260101,
]

# The last two sort differently by code point than by UTF-16 code unit.
GEO_COUNTRY_CODES = [
    "US",
    "US",
    "US",
    "NA",
    "FR",
    "CY",
    "ZZ",
    "us",
    " US",
    "US\n",
    "",
    None,
    "THA",
    *"ABCDE",
    "Ａ",
    "\U0001d400",
]
ACTOR_COUNTRIES = [
    "USA",
    "USA",
    "BRA",
    "CHN",
    "FJI",
    "TUR",
    "EGY",
    "DNK",
    "XXX",
    "usa",
    "USA ",
    "",
    None,
]
OUTLETS = ["wire.example"] * 4 + [
    "WIRE.EXAMPLE",
    " wire.example",
    "",
    None,
    "café.example",
    "café.example",
]
NAMES = [
    "acme",
    "acme",
    "Acme",
    " acme",
    "",
    "café",
    "café",
    "Ａ",
    "\U0001d400",
    *"abcdefghijkl",
]
LOCATIONS = [
    *("1#A#US#US#0#0#1", "1#B#CY#CY#0#0#2", "4#NA#FR#FR11#0#0#3", "1#C#ZZ##0#0#4"),
    *("1#D#FRX#x", "1#E#us#", "F#US", ""),
]
NUMERIC_FIELD_VALUES = [
    *(
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        "7.0",
        "7.",
        ".7",
        "7e2",
        "7E-2",
        "1e999",
        "7d",
        "0x7",
        "1_0",
        "-",
        "NaN",
    ),
    *(
        "Infinity",
        "٧",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "0" * 30 + "7",
    ),
]


def generate_dirty_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all six tables."""
    dice = random.Random(11)
    downloads = _generate_downloads(dice)
    return {
        EVENTS.table: _with_duplicates(
            dice,
            [_generate_event(dice, _random_delivery_time(dice)) for _ in range(700)],
        ),
        MENTIONS.table: _with_duplicates(
            dice,
            [_generate_mention(dice, _random_delivery_time(dice)) for _ in range(1500)]
            + _generate_mention_bursts(dice),
        ),
        GKG.table: _with_duplicates(
            dice,
            [_generate_article(dice, _random_delivery_time(dice)) for _ in range(200)],
        ),
        "country_regions": [
            {"country_code": code, "region_mundo": region}
            for code, region in [
                *[
                    ("US", "Norteamérica"),
                    ("NA", "África"),
                    ("CY", "Europa"),
                    ("CY", "Asia"),
                    ("FR", "Europa"),
                ],
                *[
                    ("FR", "Europa"),
                    ("ZZ", None),
                    ("THA", "Asia"),
                    ("", ""),
                    (" US", ' "far",\nwest\\ '),
                ],
            ]
        ],
        "feed_archives": downloads,
        "feed_index": _with_duplicates(dice, _generate_index(dice, downloads)),
    }


def _with_duplicates(dice: random.Random, rows: list[dict]) -> list[dict]:
    return rows + dice.choices(rows, k=len(rows) // 10)


def _random_delivery_time(dice: random.Random) -> datetime:
    offset_seconds = dice.choice([0, 0, 0, 0, 421.5])
    return START + timedelta(
        minutes=15 * dice.randrange(NUM_SLICES), seconds=offset_seconds
    )


def _random_timestamp_near(dice: random.Random, delivered: datetime) -> int | None:
    if dice.random() < 0.15:
        return dice.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
    delay = dice.choice(
        [0, 0, 0, 900, 3600, 3601, -3600, -3601, 86400, 86401, -86400, 5 * 86400]
    )
    return to_numeric_timestamp(delivered - timedelta(seconds=delay))


def _generate_event(dice: random.Random, delivered: datetime) -> dict:
    row = {
        "globaleventid": dice.choice(EVENT_IDS[:80]),
        "sqldate": (
            dice.choice(EDGE_CASE_DATES)
            if dice.random() < 0.15
            else to_numeric_timestamp(delivered) // 10**6
        ),
        "actiongeo_countrycode": dice.choice(GEO_COUNTRY_CODES),
        "actiongeo_lat": dice.choice(
            [-90.0, -30.5, -0.1, 0.0, 4.999, 5.0, 90.0, 90.1, 1e300, None]
        ),
        "actiongeo_long": dice.choice([-180.0, -5.0, 0.5, 179.9, 180.0, -181.0, None]),
        "eventrootcode": dice.choice(
            ["01", "01", "04", "19", "20", "1", "21", "", None]
        ),
        "quadclass": dice.choice([1, 2, 3, 4, 0, 9, None]),
        "goldsteinscale": dice.choice(
            [-10.0, -5.0, -5.1, -0.1, 0.0, -0.0, 3.4, 10.0, -10.5, None]
        ),
        "avgtone": dice.choice(
            [-9.5, 0.1, 0.1, *(round(dice.uniform(-9, 9), 3) for _ in range(30)), None]
        ),
        "nummentions": dice.choice([0, 1, 5, 2**31 - 1, None]),
        "numsources": dice.choice([1, 2, 40, None]),
        "dateadded": _random_timestamp_near(dice, delivered) or 0,
        "batch_ts": delivered,
    }
    for actor in ("actor1", "actor2"):
        row[f"{actor}countrycode"] = dice.choice(ACTOR_COUNTRIES)
        row[f"{actor}type1code"] = dice.choice(
            ["GOV", "GOV", "MIL", "NGO", "gov", "EDU", "", None]
        )
        row[f"{actor}religion1code"] = dice.choice(["CHR", "MOS", "chr", "", None])
        row[f"{actor}ethniccode"] = dice.choice(["ara", "zul", "ARA", " ", "", None])
    return row


def _random_article_url(dice: random.Random) -> str | None:
    return dice.choice(
        [None, "", *(f"http://paper.example/{dice.randrange(900)}" for _ in range(3))]
    )


def _generate_mention(dice: random.Random, delivered: datetime) -> dict:
    return {
        "globaleventid": dice.choice(
            [
                HOT_EVENT_ID,
                dice.choice(EVENT_IDS),
                dice.choice([*EVENT_IDS, *[None] * 9]),
            ]
        ),
        "mentiontimedate": _random_timestamp_near(dice, delivered),
        "mentionsourcename": dice.choice(OUTLETS),
        "mentionidentifier": _random_article_url(dice),
        "mentiondoctone": dice.choice([-3.25, 0.0, 1.5, None]),
        "confidence": dice.choice([10, 100, -(2**31), None]),
        "sentenceid": dice.choice([1, 30, -1, None]),
        "batch_ts": delivered,
    }


def _generate_mention_bursts(dice: random.Random) -> list[dict]:
    """Generate hourly bursts near the breaking-news threshold, following hours with zero, many or one mention."""
    bursts = [
        (1, 0, 130),
        (1, 1, 120),
        (1, 3, 110),
        (2, 0, 60),
        (3, -1, 1),
        (3, 0, 115),
        (EVENT_IDS[9], -50, 140),
    ]
    rows = []
    for event_id, offset_hours, num_mentions in bursts:
        for _ in range(num_mentions):
            mention_time = DST_GAP_HOUR + timedelta(
                hours=offset_hours, minutes=15 * dice.randrange(4)
            )
            delivered = mention_time + timedelta(minutes=dice.choice([-60, 0, 15, 60]))
            rows.append(
                {
                    **_generate_mention(dice, delivered),
                    "globaleventid": event_id,
                    "mentiontimedate": to_numeric_timestamp(mention_time),
                }
            )
    return rows


def _random_delimited_list(dice: random.Random, values: list[str]) -> str | None:
    if dice.random() < 0.1:
        return None
    return ";".join(dice.choices(values, k=dice.randrange(7))) + dice.choice(["", ";"])


def _generate_article(dice: random.Random, delivered: datetime) -> dict:
    return {
        "gkgrecordid": f"record-{dice.getrandbits(64)}",
        "date": _random_timestamp_near(dice, delivered),
        "documentidentifier": _random_article_url(dice),
        "themes": _random_delimited_list(dice, NAMES),
        "organizations": _random_delimited_list(
            dice, NAMES + [f"rare-{dice.randrange(150)}" for _ in range(9)]
        ),
        "persons": _random_delimited_list(dice, NAMES),
        "locations": _random_delimited_list(dice, LOCATIONS),
        "quotations": dice.choice(
            [None, 'an "unmatched quote', "back\\slash\x0b ", "x" * 30_000]
        ),
        "batch_ts": delivered,
    }


def _generate_feed_line(dice: random.Random, feed: Feed, delivered: datetime) -> str:
    row = {
        EVENTS: _generate_event,
        MENTIONS: _generate_mention,
        GKG: _generate_article,
    }[feed](dice, delivered)
    if feed is EVENTS:
        row["globaleventid"] = dice.choice([*EVENT_IDS, None])
    if dice.random() < 0.4:
        numeric_field = dice.choice(
            [name for name, data_type in feed.fields if data_type != "string"]
        )
        row[numeric_field] = dice.choice(NUMERIC_FIELD_VALUES)
    line = make_feed_line(feed, **row)
    return dice.choice(
        [line] * 12 + ["", " ", line + "\textra", line.rpartition("\t")[0], line + "\r"]
    )


def _generate_archive(dice: random.Random, feed: Feed, delivered: datetime) -> bytes:
    lines = [
        _generate_feed_line(dice, feed, delivered)
        for _ in range(dice.choice([0, 12, 25]))
    ]
    text = "".join(line + dice.choice(["\n", "\r\n"]) for line in lines + lines[:1])
    valid_zip = make_zip(text[: dice.choice([None, -1])])
    corrupt_zip = valid_zip[:45] + bytes([valid_zip[45] ^ 0xFF]) + valid_zip[46:]
    return dice.choice(
        [valid_zip] * 10
        + [
            valid_zip[:-9],
            corrupt_zip,
            b"",
            b"<html>503</html>",
            make_zip(text, text),
            make_zip(),
        ]
    )


def _generate_downloads(dice: random.Random) -> list[dict]:
    rows = []
    for slice_offset in range(-2, 5):
        delivered = DST_GAP_HOUR + timedelta(minutes=15 * slice_offset)
        for feed in FEEDS:
            for url in (
                make_feed_url(feed, delivered),
                make_feed_url(feed, delivered, 2).upper(),
            ):
                for attempt in range(dice.choice([1, 1, 3])):
                    fetched_at = delivered + timedelta(minutes=1 + 50 * attempt)
                    rows.append(
                        {
                            "url": url,
                            "fetched_at": fetched_at,
                            "content": _generate_archive(dice, feed, delivered),
                        }
                    )
    mentions_zip = make_zip(make_feed_line(MENTIONS, globaleventid=1))
    for url in (
        "http://news.example/20260230000000.mentions.CSV.zip",
        "http://news.example/20260308030000/latest.mentions.CSV.zip",
        "http://news.example/20260308030000.digest.txt.zip",
        "http://news.example/events/20260308030000.mentions.CSV.zip",
    ):
        rows.append({"url": url, "fetched_at": DST_GAP_HOUR, "content": mentions_zip})
    always_corrupt_url = make_feed_url(GKG, DST_GAP_HOUR + timedelta(hours=9))
    return [
        *rows,
        {"url": always_corrupt_url, "fetched_at": DST_GAP_HOUR, "content": b"PK"},
    ]


def _generate_index(dice: random.Random, downloads: list[dict]) -> list[dict]:
    lines = [
        "",
        "503 Service Unavailable",
        "12 abc",
        "1 2 3 4",
        f"9 abc {make_feed_url(EVENTS, START)}",
    ]
    for download in downloads:
        size = len(download["content"])
        digest = hashlib.md5(download["content"]).hexdigest()
        size = dice.choice(
            [size] * 6 + [f"0{size}", f"+{size}", size + 1, "9" * 20, "big"]
        )
        separator = dice.choice([" ", "\t", " \t "])
        if dice.random() < 0.9:
            fields = [str(size), dice.choice([digest, digest.upper()]), download["url"]]
            lines.append(
                dice.choice(["", separator])
                + separator.join(fields)
                + dice.choice(["", separator])
            )
    return [{"fetched_at": DST_GAP_HOUR, "line": line} for line in lines]
