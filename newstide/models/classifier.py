"""A classifier that predicts whether an event will escalate within a day, based on its first hour of mentions."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstide.functions.stamps import (
    HOUR_SECONDS,
    epoch_seconds,
    from_epoch_seconds,
    parse_timestamp,
)
from newstide.models.artifacts import model_path, report_metrics, save_model
from newstide.plans.escalation import filter_valid_mentions
from newstide.scratch import materialize, create_scratch_folder
from newstide.sources.tables import read_mentions

MODEL_NAME = "escalation"

DAY_SECONDS = 24 * HOUR_SECONDS
TEST_DAYS = 14

# An event has escalated if it gets at least this many mentions after its first hour and within its first day.
ESCALATION_MENTIONS = 10

# Per-mention signals whose first-hour means are used as features; out-of-range values are treated as null.
SIGNALS = {
    "tone": "IF(abs(mentiondoctone) <= 100, mentiondoctone, NULL)",
    "confidence": "IF(confidence BETWEEN 0 AND 100, confidence - 50, NULL)",
    "depth": "IF(sentenceid >= 0, log1p(sentenceid), NULL)",
    "off_web": "int(mentiontype != 1)",
}


def _aggregate_early_mentions(mentions: DataFrame) -> DataFrame:
    """Aggregate mention counts and signals by event and ``second``, for each event's first two dates with mentions.

    The aggregation and rank filter both apply map-side, which bounds shuffle size even for hot or long-lived events.
    """
    aggs = (
        F.expr(f"{func}({expr}) AS {name}_{func}")
        for name, expr in SIGNALS.items()
        for func in ("sum", "count")
    )
    event_window = Window.partitionBy("globaleventid").orderBy(
        F.expr("mentiontimedate div 1000000")
    )
    return (
        filter_valid_mentions(mentions)
        .groupBy("globaleventid", "mentiontimedate")
        .agg(F.count("*").alias("mentions"), *aggs)
        .withColumn("second", epoch_seconds(parse_timestamp("mentiontimedate")))
        .withColumn("date_number", F.dense_rank().over(event_window))
        .filter("date_number <= 2")
        .withColumn("first_second", F.min("second").over(event_window))
    )


def escalation_examples(mentions: DataFrame) -> DataFrame:
    """Return one example per event with its start time, first-hour ``features`` and ``escalated`` label."""

    def sum_between(column: str, start: int, end: int = HOUR_SECONDS) -> Column:
        age = F.col("second") - F.col("first_second")
        return F.coalesce(
            F.sum(F.when((age >= start) & (age < end), F.col(column))), F.lit(0)
        )

    features = F.array(
        F.log(sum_between("mentions", 0)),
        F.log1p(sum_between("mentions", HOUR_SECONDS // 2)),
        *(
            sum_between(f"{name}_sum", 0)
            / F.greatest(sum_between(f"{name}_count", 0), F.lit(1))
            for name in SIGNALS
        ),
    )
    per_event = _aggregate_early_mentions(mentions).groupBy(
        "globaleventid", "first_second"
    )
    return per_event.agg(
        sum_between("mentions", 0).alias("first_hour_mentions"),
        sum_between("mentions", HOUR_SECONDS, DAY_SECONDS).alias("later_mentions"),
        (
            sum_between("mentions", HOUR_SECONDS, DAY_SECONDS) >= ESCALATION_MENTIONS
        ).alias("escalated"),
        features.alias("features"),
    )


def _to_ml_input(examples: DataFrame) -> DataFrame:
    return examples.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("escalated").cast("double"),
        }
    )


def fit_classifier(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a lightly regularized logistic regression."""
    return LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        _to_ml_input(examples)
    )


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the ``probability`` that each example escalates."""
    return model.transform(_to_ml_input(examples)).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples from the stored mentions, with each event's ``age`` in seconds as of the latest mention."""
    mentions = read_mentions(spark, data_dir)
    latest = filter_valid_mentions(mentions).agg(
        F.max("mentiontimedate").alias("stamp")
    )
    now = latest.select(epoch_seconds(parse_timestamp("stamp"))).first()[0]
    return materialize(
        escalation_examples(mentions).withColumn(
            "age", F.lit(now) - F.col("first_second")
        ),
        "examples",
    )


def _held_out_metrics(scored: DataFrame) -> dict[str, float | None]:
    num_events, num_escalated = scored.agg(
        F.count("*"), F.count_if("escalated")
    ).first()
    labelled = scored.withColumn("label", F.col("escalated").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labelled) if 0 < num_escalated < num_events else None
    return {"events": num_events, "escalated": num_escalated, "area_under_roc": auc}


def _fit_and_save(examples: DataFrame, output: str) -> bool:
    """Fit and save a model on the events before the test period; return False if there are none."""
    training = examples.filter(F.col("age") >= (TEST_DAYS + 1) * DAY_SECONDS)
    if training.isEmpty():
        return False
    save_model(fit_classifier(training), output, MODEL_NAME)
    return True


def _score_with_saved_model(examples: DataFrame, models: str | None) -> DataFrame:
    if models is None:
        return examples.withColumn("probability", F.lit(0.5))
    return score(LogisticRegressionModel.load(model_path(models, MODEL_NAME)), examples)


def escalation_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on older events and score events from the last two weeks that are at least a day old.

    A one-day gap between the two sets prevents test-period data from leaking into training labels. The model and
    its ROC AUC are saved to ``output``. If the training set is empty, every probability is 0.5.
    """
    output = output or create_scratch_folder(spark, MODEL_NAME)
    examples = _load_examples(spark, data_dir)
    age = F.col("age")
    held_out = examples.filter((age < TEST_DAYS * DAY_SECONDS) & (age >= DAY_SECONDS))
    scored = _score_with_saved_model(
        held_out, output if _fit_and_save(examples, output) else None
    )
    scored = scored.select(
        "globaleventid", "first_hour_mentions", "escalated", "probability"
    )
    report_metrics(spark, _held_out_metrics(scored), output, MODEL_NAME)
    return scored


def open_events(
    spark: SparkSession, data_dir: str, models: str | None = None
) -> DataFrame:
    """Score events that are at least an hour but less than a day old, using the classifier saved in ``models``.

    If ``models`` is omitted, a model is first trained and saved as in :func:`escalation_classifier`.
    """
    examples = _load_examples(spark, data_dir)
    if models is None and _fit_and_save(
        examples, model_dir := create_scratch_folder(spark, MODEL_NAME)
    ):
        models = model_dir
    scored = _score_with_saved_model(
        examples.filter(F.col("age").between(HOUR_SECONDS, DAY_SECONDS - 1)), models
    )
    start_ts = from_epoch_seconds(F.col("first_second")).alias("start_ts")
    return scored.select(
        "globaleventid",
        start_ts,
        "first_hour_mentions",
        "later_mentions",
        "probability",
    )
