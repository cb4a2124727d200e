"""Risk model predicting which asthma patients will have an exacerbation in the next 26 weeks."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortlens.functions.dates import iso_number, sunday
from cohortlens.functions.expressions import array_literal, literal
from cohortlens.operators.frames import extend, scalar, summarise
from cohortlens.operators.placement import materialise
from cohortlens.plans.indicators import has_category
from cohortlens.plans.network import Network, Topic
from cohortlens.session import unique_name
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.sources.store import TableStore, Table
from cohortlens.study import (
    ACTIVE_SMOKER,
    HOSPITAL_CONTACTS,
    INFECTIONS,
    INHALERS,
    PREVENTER,
    RELIEVERS,
    TRIGGERS,
)

logger = logging.getLogger(__name__)

RISK_MODELS = Table(
    "risk_models",
    "training_week int, scoring_week int, model_path string, area_under_roc double",
)
HORIZON_WEEKS = 26

# Predicates for counting patient days relative to the cutoff week's Sunday. Only `coming_triggers` looks ahead.
_PAST_YEAR = "days_before BETWEEN 0 AND 363"
_DAY_COUNTS = {
    "coming_triggers": f"{has_category(*TRIGGERS)} AND days_before BETWEEN {-7 * HORIZON_WEEKS} AND -1",
    "prior_triggers": f"{has_category(*TRIGGERS)} AND {_PAST_YEAR}",
    "hospital_days": f"{has_category(*HOSPITAL_CONTACTS)} AND {_PAST_YEAR}",
    "infection_days": f"{has_category(*INFECTIONS)} AND {_PAST_YEAR}",
    "reliever_days": f"{has_category(*RELIEVERS)} AND {_PAST_YEAR}",
    "preventer_days": f"{has_category(PREVENTER)} AND {_PAST_YEAR}",
}
FEATURES = (
    "log1p(prior_triggers)",
    "log1p(hospital_days)",
    "log1p(infection_days)",
    "log1p(reliever_days)",
    "log1p(preventer_days)",
    f"double(smoking_status = {literal(ACTIVE_SMOKER)})",
)


def build_examples(
    network: Network, patient_days: DataFrame, weeks: list[int]
) -> DataFrame:
    """Build one labelled example per asthma patient and `week`, with `features` as of its Sunday and the `outcome`."""
    cutoff_expr = f"explode({array_literal(weeks)}) AS week"
    week_range = range(max(min(weeks), network.weeks.start), max(weeks) + 1)
    spans = network.patient_spans(Topic.ASTHMA, Topic.SMOKING, weeks=week_range).where(
        "prevalent"
    )
    patients = spans.selectExpr("*", cutoff_expr).where(
        "week >= first_week AND week <= last_week"
    )
    events = extend(
        patient_days.selectExpr("*", cutoff_expr),
        days_before=f"datediff({sunday('week')}, indicator_date)",
    )
    join_keys = [*PATIENT_KEY, "week"]
    counts = summarise(
        events,
        join_keys,
        **{name: f"count_if({predicate})" for name, predicate in _DAY_COUNTS.items()},
    )
    return (
        patients.join(counts, join_keys, "left")
        .fillna(0, list(_DAY_COUNTS))
        .withColumn("features", array_to_vector(expr(f"array({', '.join(FEATURES)})")))
        .selectExpr(
            *join_keys,
            "prior_triggers",
            "coming_triggers > 0 AS outcome",
            "double(outcome) AS label",
            "features",
        )
    )


def exacerbation_risk_model(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train on the cohort from 52 weeks before the latest week, then score `risk` for the cohort 26 weeks before it.

    The model is a ridge logistic regression with a one-year feature lookback. It is saved to the store and
    reloaded for scoring, then recorded in the `risk_models` table with its ROC AUC on the scoring week.
    If the training data lacks either class, no model is trained and `risk` is null.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    patient_days = network.patient_days(
        *TRIGGERS, *HOSPITAL_CONTACTS, *INFECTIONS, *INHALERS
    )
    scoring_week = network.weeks.stop - 1 - HORIZON_WEEKS
    training_week = scoring_week - HORIZON_WEEKS
    examples = materialise(
        build_examples(network, patient_days, [training_week, scoring_week])
    )
    train_df = examples.where(f"week = {training_week}")
    scoring_df = examples.where(f"week = {scoring_week}")
    output_cols = [*PATIENT_KEY, "prior_triggers", "outcome"]
    if not _has_both_outcomes(train_df):
        return scoring_df.selectExpr(*output_cols, "double(NULL) AS risk")

    model_path = store.path(f"models/{unique_name('exacerbation-risk')}")
    GeneralizedLinearRegression(
        family="binomial", regParam=0.005, predictionCol="risk"
    ).fit(train_df).save(model_path)
    predictions = GeneralizedLinearRegressionModel.load(model_path).transform(
        scoring_df
    )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(predictions) if _has_both_outcomes(scoring_df) else None
    logger.info(
        "Area under the ROC curve in week %d: %s", iso_number(scoring_week), auc
    )
    model_metadata = extend(
        spark.range(1, numPartitions=1),
        training_week=literal(iso_number(training_week)),
        scoring_week=literal(iso_number(scoring_week)),
        model_path=literal(model_path),
        area_under_roc=literal(auc),
    )
    store.append(RISK_MODELS, model_metadata)
    return predictions.selectExpr(*output_cols, "risk")


def _has_both_outcomes(df: DataFrame) -> bool:
    return bool(scalar(df, "bool_or(outcome) AND bool_or(NOT outcome)"))
