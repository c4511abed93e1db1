"""Forecast each country's next-day conflict count from the last two weeks of event counts and tone.

A single linear model is shared by all countries. Every feature scales with a country's news volume and there is
no intercept, so the same coefficients fit large and small countries, and two weeks without events predict zero.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstide.files import exists
from newstide.functions.stamps import to_date_key
from newstide.models.artifacts import model_path, report_metrics, save_model
from newstide.operators.grouping import sum_by
from newstide.operators.timeline import tick_range_window
from newstide.plans.tallies import (
    filter_contributing_tallies,
    with_epoch_day,
    read_tallies,
)
from newstide.scratch import materialize, create_scratch_folder
from newstide.session import create_local_dataframe

MODEL_NAME = "conflict_forecast"
FORECAST_SCHEMA = "fecha int, pais string, conflictos bigint, conflictos_ayer bigint, conflictos_previstos double"

LOOKBACK_DAYS = 14
TEST_DAYS = 14
MEASURES = ("scored", "conflicts", "rated", "rated_tone")
MONDAY, SATURDAY, SUNDAY = 0, 5, 6

# The daily tone shift is smoothed with this many pseudo-events at the baseline tone, then clipped.
TONE_PRIOR_EVENTS = 3
MAX_TONE_SHIFT = 10.0


def aggregate_by_country_day(tallies: DataFrame) -> DataFrame:
    """Aggregate scored events with valid dates by country and ``day`` (days since the Unix epoch)."""
    daily = sum_by(
        filter_contributing_tallies(tallies, "scored", "fecha", "pais"),
        ["fecha", "pais"],
        *MEASURES,
    )
    return with_epoch_day(daily).drop("fecha")


def forecast_examples(daily: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Build country-day examples with the ``conflictos`` label and ``features`` derived only from earlier days.

    Every country has a row for each day from ``first_day`` to ``last_day``. Earlier days are omitted if neither they
    nor the preceding two weeks have events, since all-zero rows would not affect the fit.
    """
    following_days = F.sequence("day", F.col("day") + LOOKBACK_DAYS)
    required_days = F.array_union(
        following_days, F.sequence(F.lit(first_day), F.lit(last_day))
    )
    calendar = daily.select("pais", F.explode(required_days).alias("day"))
    country_days = sum_by(
        daily.unionByName(calendar, allowMissingColumns=True),
        ["pais", "day"],
        *MEASURES,
    )

    def lag_sum(measure: str, num_days: int) -> Column:
        return F.coalesce(
            F.sum(measure).over(tick_range_window("pais", "day", -num_days, -1)),
            F.lit(0),
        )

    volume = lag_sum("scored", 7) / 7
    recent_mean = lag_sum("conflicts", LOOKBACK_DAYS) / LOOKBACK_DAYS
    mean_tone = lag_sum("rated_tone", LOOKBACK_DAYS) / F.greatest(
        lag_sum("rated", LOOKBACK_DAYS), F.lit(1)
    )
    tone_shift = (lag_sum("rated_tone", 1) - mean_tone * lag_sum("rated", 1)) / (
        lag_sum("rated", 1) + TONE_PRIOR_EVENTS
    )
    date = F.date_from_unix_date("day")
    features = F.array(
        lag_sum("conflicts", 1),
        lag_sum("conflicts", 7) / 7,
        recent_mean,
        lag_sum("scored", 1),
        volume,
        volume
        * F.greatest(
            F.least(tone_shift, F.lit(MAX_TONE_SHIFT)), F.lit(-MAX_TONE_SHIFT)
        ),
        *(
            volume * (F.weekday(date) == weekday).cast("int")
            for weekday in (MONDAY, SATURDAY, SUNDAY)
        ),
    )
    return country_days.filter(F.col("day") <= last_day).select(
        to_date_key(date).alias("fecha"),
        "pais",
        F.coalesce("conflicts", F.lit(0)).alias("conflictos"),
        lag_sum("conflicts", 1).alias("conflictos_ayer"),
        recent_mean.alias("recent_mean"),
        "day",
        F.min(F.when(F.col("scored") > 0, F.col("day")))
        .over(Window.partitionBy("pais"))
        .alias("known_since"),
        features.alias("features"),
        # The variance of a count grows with its mean, so down-weight high-volume days.
        (1 / (1 + F.greatest(volume, lag_sum("scored", 1)))).alias("weight"),
    )


def _to_ml_input(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def fit_forecast(examples: DataFrame) -> LinearRegressionModel:
    """Fit the model by weighted least squares, in one pass over the examples."""
    return LinearRegression(
        labelCol="conflictos", weightCol="weight", fitIntercept=False
    ).fit(_to_ml_input(examples))


def forecast(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Return the actual, previous-day and predicted conflict counts per example, with predictions clipped at zero."""
    return model.transform(_to_ml_input(examples)).selectExpr(
        "fecha",
        "pais",
        "conflictos",
        "conflictos_ayer",
        "greatest(nanvl(prediction, 0D), 0D) AS conflictos_previstos",
    )


def _load_country_days(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int | None]:
    """Return the stored events aggregated by :func:`aggregate_by_country_day`, along with the latest day."""
    daily = materialize(aggregate_by_country_day(read_tallies(spark, data_dir)), "days")
    return daily, daily.agg(F.max("day")).first()[0]


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("conflictos"), 2)))


def next_day_conflict_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on all but the last 14 days and forecast each held-out day for the countries seen in training.

    Saves the model to ``output``, along with its test RMSE and that of a naive previous-day baseline.
    """
    output = output or create_scratch_folder(spark, MODEL_NAME)
    daily, last_day = _load_country_days(spark, data_dir)
    if last_day is None:
        return create_local_dataframe(spark, [], FORECAST_SCHEMA)
    first_test_day = last_day - TEST_DAYS + 1
    examples = materialize(
        forecast_examples(daily, first_test_day, last_day), "examples"
    )
    train_df = examples.filter(F.col("day") < first_test_day)
    if train_df.isEmpty():
        return create_local_dataframe(spark, [], FORECAST_SCHEMA)

    model = fit_forecast(train_df)
    save_model(model, output, MODEL_NAME)
    predictions = forecast(
        model,
        examples.filter(f"day >= {first_test_day} AND known_since < {first_test_day}"),
    )
    metrics = predictions.agg(
        _rmse("conflictos_previstos").alias("model_rmse"),
        _rmse("conflictos_ayer").alias("baseline_rmse"),
    )
    report_metrics(spark, metrics.first().asDict(), output, MODEL_NAME)
    return predictions


def conflicts_tomorrow(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Forecast each country's conflicts for the day after the latest event, using the model saved in ``models``.

    If ``models`` is omitted, :func:`next_day_conflict_forecast` trains and saves a model first. If there is no
    training data, the forecast falls back to the mean of the last two weeks.
    """
    if models is None:
        next_day_conflict_forecast(
            spark, data_dir, model_dir := create_scratch_folder(spark, MODEL_NAME)
        )
        models = model_dir if exists(spark, model_path(model_dir, MODEL_NAME)) else None
    daily, last_day = _load_country_days(spark, data_dir)
    forecast_day = (last_day or 0) + 1
    examples = forecast_examples(daily, forecast_day, forecast_day).filter(
        F.col("day") == forecast_day
    )
    if models is None:
        predictions = examples.withColumnRenamed("recent_mean", "conflictos_previstos")
    else:
        predictions = forecast(
            LinearRegressionModel.load(model_path(models, MODEL_NAME)), examples
        )
    return predictions.selectExpr(
        "fecha", "pais", "conflictos_ayer AS conflictos_hoy", "conflictos_previstos"
    )
