"""Tests that compare column expressions with pure-Python reference results."""

import random
import re
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from newstide.functions import packed, stamps
from newstide.functions.stats import MEAN_TOLERANCE, pearson
from newstide.session import create_local_dataframe
from tests.dirty_data import (
    INVALID_TIMESTAMPS,
    LOCATIONS,
    EDGE_CASE_DATES,
    EDGE_CASE_TIMESTAMPS,
    DST_GAP_HOUR,
)
from tests.exact_counts import valid_time
from tests.support import assert_same_rows, collect_sorted_rows


def make_boundary_timestamps() -> list[int | None]:
    rng = random.Random(5)
    component_values = (
        [1000, 1900, 2000, 2024, 2026, 9999],
        range(14),
        [0, 1, *range(28, 33)],
        [0, 23, 24],
        *[[0, 59, 60]] * 2,
    )
    random_timestamps = [
        int("".join(f"{rng.choice(values):02d}" for values in component_values))
        for _ in range(3000)
    ]
    return [*random_timestamps, *INVALID_TIMESTAMPS, *EDGE_CASE_TIMESTAMPS, -(2**63)]


def test_timestamp_parsing_matches_python(spark):
    raw_timestamps = make_boundary_timestamps()
    actual_df = create_local_dataframe(
        spark, zip(raw_timestamps), "stamp bigint"
    ).select(
        "stamp",
        stamps.is_valid_timestamp("stamp"),
        stamps.parse_timestamp("stamp"),
        stamps.timestamp_to_date_key("stamp"),
    )
    timestamp_pairs = [(raw, valid_time(raw)) for raw in raw_timestamps]
    assert_same_rows(
        actual_df,
        [
            (raw, bool(parsed), parsed, parsed and raw // 10**6)
            for raw, parsed in timestamp_pairs
        ],
    )


def test_date_key_parsing_matches_python(spark):
    date_keys = [
        *EDGE_CASE_DATES,
        -(2**31),
        *(
            year * 10_000 + month_day
            for year in (1900, 2024)
            for month_day in range(1340)
        ),
    ]
    actual_df = create_local_dataframe(spark, zip(date_keys), "day int").select(
        "day", stamps.parse_date_key("day")
    )
    assert_same_rows(
        actual_df,
        [
            (date_key, (parsed := valid_time(date_key, 8)) and parsed.date())
            for date_key in date_keys
        ],
    )


def test_conversions_ignore_session_time_zone(spark):
    timestamps = [
        DST_GAP_HOUR,
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2026, 11, 1, 1, 30),
    ]
    time_col = F.col("time")
    actual_df = create_local_dataframe(
        spark, zip(timestamps), "time timestamp_ntz"
    ).select(
        stamps.epoch_seconds(time_col),
        stamps.from_zoned(stamps.to_zoned(time_col)),
        stamps.stamp_number(time_col),
    )
    assert_same_rows(
        actual_df,
        [
            (int((t - stamps.EPOCH).total_seconds()), t, int(f"{t:%Y%m%d%H%M%S}"))
            for t in timestamps
        ],
    )


def test_split_packed_list_keeps_duplicates_and_whitespace(spark):
    packed_df = create_local_dataframe(
        spark, [(1, "A;B;;A; ;"), (2, ""), (3, None)], "id int, text string"
    )
    assert collect_sorted_rows(
        packed_df.select("id", packed.split_packed_list("text"))
    ) == [(1, ["A", "B", "A", " "]), (2, []), (3, None)]


def test_extracts_only_first_country_code_per_location(spark):
    text = ";".join([*LOCATIONS, "#A", "B#", "line\n#GM#\n#FR#"])
    expected = [
        match[1]
        for location in text.split(";")
        if (match := re.search("#([A-Z]{2})#", location))
    ]
    assert (
        create_local_dataframe(spark, [(text,)], "text string")
        .select(packed.place_countries("text"))
        .first()[0]
        == expected
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 2), (2, 1), (4, 7)], statistics.correlation([1, 2, 4], [2, 1, 7])),
        ([], None),
        ([(1, 2)], None),
        ([(0.1, 1), (0.1, 2), (0.1, 5)], None),
        ([(0.1 + 0.2, 1), (0.3, 2)], None),
    ],
)
def test_correlation_is_null_when_undefined(spark, points, expected):
    correlation_df = create_local_dataframe(spark, points, "x double, y int").select(
        pearson("x", "y", MEAN_TOLERANCE)
    )
    assert_same_rows(correlation_df, [(expected,)])
