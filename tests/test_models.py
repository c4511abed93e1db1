"""Tests for model labels (against brute-force references), holdout accuracy and model persistence."""

import json
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import SparseVector

from newstide.models import classifier, event_mix, forecast, topics
from newstide.models.artifacts import metrics_path, model_path
from newstide.models.lda import fit_lda
from newstide.session import default_settings
from newstide.sources.tables import read_events
from tests.exact_counts import valid_time
from tests.support import (
    DAY,
    HOUR,
    NOON,
    assert_same_rows,
    make_table_df,
    collect_sorted_rows,
    to_numeric_timestamp,
    read_stored_rows,
    write_table,
)


def to_date_key(timestamp) -> int:
    return to_numeric_timestamp(timestamp) // 10**6


def read_metrics(output_dir: Path, model_name: str) -> dict:
    return json.loads(Path(metrics_path(str(output_dir), model_name)).read_text())


def expected_holdout_conflicts(data_dir: str) -> list[tuple]:
    conflicts = Counter()
    for event in read_stored_rows(data_dir, "news_events"):
        day, country, score = (
            valid_time(event["sqldate"], 8),
            event["actiongeo_countrycode"],
            event["goldsteinscale"],
        )
        if None not in (day, country, score):
            conflicts[day, country] += score < 0
    holdout_days = [
        max(conflicts)[0] - offset * DAY for offset in range(14) if conflicts
    ]
    countries = {country for day, country in conflicts if day < holdout_days[-1]}
    return [
        (to_date_key(day), code, conflicts[day, code], conflicts[day - DAY, code])
        for day in holdout_days
        for code in countries
    ]


def expected_holdout_events(data_dir: str) -> list[tuple]:
    times_by_event = defaultdict(list)
    for mention in read_stored_rows(data_dir, "news_mentions"):
        if mention["globaleventid"] is not None and (
            time := valid_time(mention["mentiontimedate"])
        ):
            times_by_event[mention["globaleventid"]].append(time)
    latest = max(map(max, times_by_event.values()), default=None)
    expected = []
    for event_id, mention_times in times_by_event.items():
        start = min(mention_times)
        if DAY <= latest - start < 14 * DAY:
            ages = [time - start for time in mention_times]
            expected.append(
                (
                    event_id,
                    sum(age < HOUR for age in ages),
                    sum(HOUR <= age < DAY for age in ages) >= 10,
                )
            )
    return expected


@pytest.fixture(scope="module")
def fitted_forecast(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("forecast")
    return output_dir, collect_sorted_rows(
        forecast.next_day_conflict_forecast(spark, sample_dir, str(output_dir))
    )


@pytest.fixture(scope="module")
def fitted_classifier(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("classifier")
    return output_dir, collect_sorted_rows(
        classifier.escalation_classifier(spark, sample_dir, str(output_dir))
    )


def test_forecast_outperforms_previous_day_baseline(sample_dir, fitted_forecast):
    output_dir, rows = fitted_forecast
    assert_same_rows([row[:4] for row in rows], expected_holdout_conflicts(sample_dir))
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    model_rmse, baseline_rmse = (
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, baseline)
    )
    assert predicted.min() >= 0
    assert model_rmse < baseline_rmse
    expected = {"model_rmse": model_rmse, "baseline_rmse": baseline_rmse}
    assert read_metrics(output_dir, forecast.MODEL_NAME) == pytest.approx(expected)


def test_saved_forecast_reproduces_predictions_without_target_day_data(
    spark, sample_dir, fitted_forecast, tmp_path
):
    output_dir, rows = fitted_forecast
    target_day = min(row[0] for row in rows)
    events = read_stored_rows(sample_dir, "news_events")
    write_table(
        tmp_path,
        "news_events",
        [event for event in events if (event["sqldate"] or 0) < target_day],
    )

    forecast_df = forecast.conflicts_tomorrow(spark, str(tmp_path), str(output_dir))

    assert_same_rows(
        forecast_df, [(*row[:2], *row[3:]) for row in rows if row[0] == target_day]
    )


def test_classifier_meets_roc_auc_threshold(sample_dir, fitted_classifier):
    output_dir, rows = fitted_classifier
    assert_same_rows([row[:3] for row in rows], expected_holdout_events(sample_dir))
    positive_scores, negative_scores = (
        np.array([row[3] for row in rows if row[2] == label]) for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.85
    assert read_metrics(output_dir, classifier.MODEL_NAME)[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)


def test_saved_classifier_reproduces_score_from_first_hour_mentions(
    spark, sample_dir, fitted_classifier, tmp_path
):
    output_dir, rows = fitted_classifier
    event_id, first_hour_mentions, _, probability = next(row for row in rows if row[2])
    mentions = [
        row
        for row in read_stored_rows(sample_dir, "news_mentions")
        if row["globaleventid"] == event_id
    ]
    timestamped_mentions = [
        (time, row) for row in mentions if (time := valid_time(row["mentiontimedate"]))
    ]
    first_hour_end = min(time for time, _ in timestamped_mentions) + HOUR
    new_event_mention = {
        "globaleventid": 1,
        "mentiontimedate": to_numeric_timestamp(first_hour_end),
    }
    write_table(
        tmp_path,
        "news_mentions",
        [
            new_event_mention,
            *(row for time, row in timestamped_mentions if time < first_hour_end),
        ],
    )

    scored_df = classifier.open_events(spark, str(tmp_path), str(output_dir))

    assert_same_rows(
        scored_df,
        [(event_id, first_hour_end - HOUR, first_hour_mentions, 0, probability)],
    )


def test_open_events_are_scored_by_new_model_when_none_is_provided(spark, data_dir):
    times_by_event = defaultdict(list)
    for mention in read_stored_rows(data_dir, "news_mentions"):
        if mention["globaleventid"] is not None and (
            time := valid_time(mention["mentiontimedate"])
        ):
            times_by_event[mention["globaleventid"]].append(time)
    latest = max(map(max, times_by_event.values()), default=None)
    expected = [
        (
            event_id,
            start,
            first_hour_mentions := sum(time < start + HOUR for time in mention_times),
            len(mention_times) - first_hour_mentions,
        )
        for event_id, mention_times in times_by_event.items()
        if HOUR <= latest - (start := min(mention_times)) < DAY
    ]
    rows = collect_sorted_rows(classifier.open_events(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] <= 1 for row in rows)


def test_forecast_falls_back_to_recent_mean_without_training_data(spark, tmp_path):
    events = [("FR", 20260131, -1.0)] * 6 + [
        ("FR", 20260130, -1.0),
        ("NA", 20260129, 2.0),
    ]
    columns = ("actiongeo_countrycode", "sqldate", "goldsteinscale")
    write_table(
        tmp_path, "news_events", [dict(zip(columns, event)) for event in events]
    )
    expected = [(20260201, "FR", 6, 0.5), (20260201, "NA", 0, 0.0)]
    assert_same_rows(forecast.conflicts_tomorrow(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("data_dir", ["dirty", "empty"], indirect=True)
def test_forecast_handles_dirty_and_empty_input(spark, data_dir):
    rows = collect_sorted_rows(forecast.next_day_conflict_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected_holdout_conflicts(data_dir))
    assert all(0 <= row[4] < math.inf for row in rows)


@pytest.mark.parametrize("data_dir", ["dirty", "empty"], indirect=True)
def test_classifier_handles_dirty_and_empty_input(spark, data_dir):
    rows = collect_sorted_rows(classifier.escalation_classifier(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], expected_holdout_events(data_dir))
    assert all(0 <= row[3] <= 1 for row in rows)


def test_countries_are_assigned_to_nearest_centroid(spark, data_dir):
    root_codes = [f"{code:02d}" for code in range(1, 21)]
    counts = defaultdict(lambda: np.zeros(20))
    for event in read_stored_rows(data_dir, "news_events"):
        if (
            event["actiongeo_countrycode"] is not None
            and event["eventrootcode"] in root_codes
        ):
            counts[event["actiongeo_countrycode"]][
                root_codes.index(event["eventrootcode"])
            ] += 1
    mixes = {
        country: event_counts / event_counts.sum()
        for country, event_counts in counts.items()
        if event_counts.sum() >= 20
    }

    rows = collect_sorted_rows(event_mix.country_event_mix_clusters(spark, data_dir))

    assert_same_rows(
        [row[:2] for row in rows],
        [(country, int(counts[country].sum())) for country in mixes],
    )
    members = {
        cluster: [row[0] for row in rows if row[2] == cluster]
        for _, _, cluster, _ in rows
    }
    centroids = {
        cluster: np.mean([mixes[country] for country in countries], axis=0)
        for cluster, countries in members.items()
    }
    assert len(members) == min(5, len(set(map(tuple, mixes.values()))))
    for country, _, cluster, distance in rows:
        assert cluster == min(members[cluster])
        assert distance == pytest.approx(
            math.dist(mixes[country], centroids[cluster]), abs=1e-9
        )
        assert (
            distance
            <= min(
                math.dist(mixes[country], centroid) for centroid in centroids.values()
            )
            + 1e-9
        )


def test_clusters_are_independent_of_input_partitioning(spark, dirty_dir):
    events_df = read_events(spark, dirty_dir)
    assert_same_rows(
        event_mix.cluster_by_event_mix(events_df),
        event_mix.cluster_by_event_mix(events_df.repartition(5)),
    )


def test_identical_event_mixes_share_one_cluster(spark):
    events_df = make_table_df(
        spark,
        "news_events",
        "actiongeo_countrycode eventrootcode",
        [("B", "01"), ("A", "01")] * 20,
    )
    assert_same_rows(
        event_mix.cluster_by_event_mix(events_df),
        [("A", 20, "A", 0.0), ("B", 20, "A", 0.0)],
    )


def test_topic_model_recovers_synthetic_theme_groups(spark):
    rng = random.Random(8)
    theme_prefixes = {"NO": "SEA", "EG": "SAND"}
    rows = [
        (
            f"{code}{i}",
            to_numeric_timestamp(NOON),
            ";".join(f"{prefix}_{n}" for n in rng.sample(range(8), 6)),
            f"1#x#{code}#",
        )
        for code, prefix in theme_prefixes.items()
        for i in range(100)
    ]
    articles_df = make_table_df(
        spark, "news_gkg", "gkgrecordid date themes locations", rows
    )
    regions_df = make_table_df(
        spark, "country_regions", "country_code region_mundo", theme_prefixes.items()
    )

    dominant_topics = collect_sorted_rows(
        topics.compute_regional_topic_shares(articles_df, regions_df, topics=2).filter(
            "share > 0.8"
        )
    )

    assert [(region, year) for region, year, *_ in dominant_topics] == [
        ("SAND", "2026"),
        ("SEA", "2026"),
    ]
    for region, _, _, label, *_ in dominant_topics:
        assert {theme.partition("_")[0] for theme in label.split("|")} == {region}


def test_blockwise_lda_matches_mllib(spark):
    rng = random.Random(3)
    documents = [
        {term: rng.randint(1, 3) for term in rng.sample(range(30), rng.randint(1, 9))}
        for _ in range(90)
    ]
    vectors_df = spark.createDataFrame(
        spark.sparkContext.parallelize(
            [(SparseVector(30, term_counts),) for term_counts in documents], 3
        )
    )
    vectors_df = vectors_df.toDF("features")
    expected = (
        LDA(k=4, optimizer="em", maxIter=5, docConcentration=[1.05], seed=7)
        .fit(vectors_df)
        .toLocal()
    )

    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        actual = fit_lda(vectors_df, 30, 4, 5, 1.05, seed=7)

    assert actual.topicsMatrix().toArray() == pytest.approx(
        expected.topicsMatrix().toArray(), rel=1e-9
    )
    distributions = [
        [row.topicDistribution for row in model.transform(vectors_df).collect()]
        for model in (actual, expected)
    ]
    assert np.array(distributions[0]) == pytest.approx(
        np.array(distributions[1]), rel=1e-9
    )


def test_topic_model_covers_all_themes_and_outperforms_unigram_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    articles = list(
        {
            row["gkgrecordid"]: row for row in read_stored_rows(sample_dir, "news_gkg")
        }.values()
    )
    themes = [sorted(set((row["themes"] or "").split(";")) - {""}) for row in articles]
    write_table(tmp_path, "news_gkg", articles[200:])
    write_table(tmp_path, "country_regions", [])
    topics.theme_topics(spark, str(tmp_path), str(tmp_path))

    vocabulary = CountVectorizerModel.load(
        model_path(str(tmp_path), "theme_vocabulary")
    ).vocabulary
    assert set(vocabulary) == {
        theme for article_themes in themes[200:] for theme in article_themes
    }
    counts = (
        LocalLDAModel.load(model_path(str(tmp_path), "theme_topics"))
        .topicsMatrix()
        .toArray()
        + 0.1
    )
    term_topic_probs = counts / counts.sum(axis=0)
    unigram_probs = counts.sum(axis=1) / counts.sum()
    log_likelihood_ratios = []
    for article_themes in themes[:200]:
        term_ids = [
            vocabulary.index(theme) for theme in article_themes if theme in vocabulary
        ]
        topic_weights = np.ones(term_topic_probs.shape[1])
        for _ in range(20):
            weighted_probs = term_topic_probs[term_ids[::2]] * topic_weights
            topic_weights = 0.5 + (
                weighted_probs / weighted_probs.sum(axis=1, keepdims=True)
            ).sum(axis=0)
        log_likelihood_ratios += list(
            np.log(
                term_topic_probs[term_ids[1::2]]
                @ topic_weights
                / topic_weights.sum()
                / unigram_probs[term_ids[1::2]]
            )
        )
    assert np.mean(log_likelihood_ratios) > 0.05


@pytest.mark.parametrize("data_dir", ["dirty", "empty"], indirect=True)
def test_topic_shares_sum_to_one_per_region_and_year(spark, data_dir):
    share_totals = Counter()
    for region, year, *_, share in collect_sorted_rows(
        topics.theme_topics(spark, data_dir)
    ):
        share_totals[region, year] += share
    assert bool(share_totals) == bool(read_stored_rows(data_dir, "news_gkg"))
    assert all(total == pytest.approx(1) for total in share_totals.values())
