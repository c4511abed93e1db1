"""Pure-Python reference implementations for expected results that can't be expressed in SQL."""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame

from tests.support import assert_estimates, collect_sorted_rows, read_stored_rows


def valid_time(value: int | None, digits: int = 14) -> datetime | None:
    """Parse a ``yyyyMMddHHmmss`` integer, or ``yyyyMMdd`` as midnight if ``digits`` is 8. Return None if invalid."""
    if value is None or not 10 ** (digits - 1) <= value < 10**digits:
        return None
    text = str(value)
    try:
        return datetime(
            int(text[:4]),
            *(int(text[start : start + 2]) for start in range(4, digits, 2))
        )
    except ValueError:
        return None


def assert_diversity(result: DataFrame, data_dir: str, per_day: bool) -> None:
    """Assert that source diversity estimates are close to the exact counts from joining mentions to event rows."""
    countries_by_event = defaultdict(list)
    mentions_by_key = defaultdict(list)
    for event in read_stored_rows(data_dir, "news_events"):
        if event["actiongeo_countrycode"] is not None:
            countries_by_event[event["globaleventid"]].append(
                event["actiongeo_countrycode"]
            )
    for mention in read_stored_rows(data_dir, "news_mentions"):
        if mention["mentionsourcename"] is None or (
            per_day and not valid_time(mention["mentiontimedate"])
        ):
            continue
        day = [mention["mentiontimedate"] // 10**6] if per_day else []
        for country in countries_by_event[mention["globaleventid"]]:
            mentions_by_key[(*day, country)].append(
                (mention["mentionsourcename"], mention["globaleventid"])
            )

    for (
        *key,
        num_outlets,
        num_mentions,
        num_events,
        diversity_index,
    ) in collect_sorted_rows(result):
        outlet_names, event_ids = zip(*mentions_by_key.pop(tuple(key)))
        assert (num_mentions, diversity_index) == (
            len(event_ids),
            num_outlets / num_events,
        )
        assert_estimates(num_outlets, len(set(outlet_names)), 0.1)
        assert_estimates(num_events, len(set(event_ids)), 0.1)
    assert not mentions_by_key
