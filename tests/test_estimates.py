"""Tests that sketch-based estimates match exact counts within their error bounds."""

from collections import Counter, defaultdict

from newstide.jobs.reach import (
    add_mentions,
    daily_reach_table,
    reach_by_period,
    source_reach_rollup,
)
from newstide.plans.articles import frequent_organizations_approx
from newstide.plans.coverage import source_diversity_approx
from newstide.plans.quality import column_profile
from newstide.sources.schemas import FEEDS
from newstide.streaming.mentions import stream_source_diversity
from tests.exact_counts import assert_diversity, valid_time
from tests.support import (
    assert_estimates,
    list_data_files,
    collect_sorted_rows,
    read_stored_rows,
)


def test_column_profile(spark, data_dir):
    profile = {
        row[:2]: row[2:] for row in collect_sorted_rows(column_profile(spark, data_dir))
    }
    for feed in FEEDS:
        rows = read_stored_rows(data_dir, feed.table)
        for column, data_type in (*feed.fields, ("batch_ts", "timestamp_ntz")):
            values = [row[column] for row in rows]
            *exact_stats, approx_distinct = profile.pop((feed.table, column))
            assert exact_stats == [data_type, len(values), values.count(None)]
            assert_estimates(approx_distinct, len(set(values) - {None}), 0.05)
    assert not profile


def test_source_diversity(spark, data_dir):
    assert_diversity(source_diversity_approx(spark, data_dir), data_dir, per_day=False)


def test_streaming_source_diversity(spark, data_dir):
    assert_diversity(stream_source_diversity(spark, data_dir), data_dir, per_day=True)


def test_frequent_organizations(spark, data_dir):
    organization_lists = (
        article["organizations"] or ""
        for article in read_stored_rows(data_dir, "news_gkg")
    )
    exact_counts = Counter(
        name for names in organization_lists for name in names.split(";") if name
    )
    error_bound = 0.001 * exact_counts.total()

    actual_rows = collect_sorted_rows(frequent_organizations_approx(spark, data_dir))

    assert {name for name, _, _ in actual_rows} >= {
        name for name, count in exact_counts.items() if count >= 2 * error_bound
    }
    for name, estimate, total in actual_rows:
        assert total == exact_counts.total()
        assert exact_counts[name] >= error_bound >= abs(estimate - exact_counts[name])


def test_reach_rollup_by_day_month_and_all_time(spark, data_dir):
    pairs_by_period = defaultdict(list)
    for mention in read_stored_rows(data_dir, "news_mentions"):
        observed = mention["mentionsourcename"], mention["globaleventid"]
        if None not in observed and valid_time(mention["mentiontimedate"]):
            day = str(mention["mentiontimedate"])[:8]
            for period in (("day", day), ("month", day[:6]), ("all", "all")):
                pairs_by_period[period].append(observed)

    for level, period, mention_count, *estimates in collect_sorted_rows(
        source_reach_rollup(spark, data_dir)
    ):
        observed = pairs_by_period.pop((level, period))
        assert mention_count == len(observed)
        for estimate, values in zip(estimates, zip(*observed), strict=True):
            assert_estimates(estimate, len(set(values)), 0.06)
    assert not pairs_by_period


def test_daily_sketches_stay_small_and_ignore_replayed_batches(spark, tmp_path):
    def make_batch_df(start_id: int):
        return spark.range(start_id, start_id + 200_000).selectExpr(
            "id AS globaleventid",
            "string(id % 50000) AS mentionsourcename",
            "20260110120000 AS mentiontimedate",
        )

    table = daily_reach_table(spark, str(tmp_path))
    for batch_id, start_id in (("morning", 0), ("evening", 100_000), ("morning", 0)):
        add_mentions(table, batch_id, make_batch_df(start_id))

    for _, _, mention_count, outlet_estimate, event_estimate in collect_sorted_rows(
        reach_by_period(table.read())
    ):
        assert mention_count == 400_000
        assert_estimates(outlet_estimate, 50_000, 0.03)
        assert_estimates(event_estimate, 300_000, 0.03)
    assert 0 < sum(file.stat().st_size for file in list_data_files(tmp_path)) < 50_000
