"""Predict which copies will go idle using logistic regression on recent copy-level and title-level loans."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    rint,
    struct,
    when,
)

from shelfstats.functions.times import as_utc, days_between, months_before
from shelfstats.models.common import (
    log1p_vector,
    report_metrics,
    add_smoothing_examples,
)
from shelfstats.operators.loans import issued_by, issued_within
from shelfstats.operators.skew import lookup_join
from shelfstats.workspace import materialize

_IDLE_MONTHS = 6
_LOOKBACK_MONTHS = (3, 6, 12)
_FEATURES = (
    "days_unused",
    "lent_copies",
    *(f"loans_{n}" for n in _LOOKBACK_MONTHS),
    *(f"title_rate_{n}" for n in _LOOKBACK_MONTHS),
)


def _aggregate_features_as_of(
    as_of: datetime, in_label_window: Column, *, is_training: bool
) -> Column:
    """Aggregate a copy's loan features at ``as_of``, labelling it idle if no later loan is in the label window."""
    is_historical = issued_by(as_of)
    last_loan_date = F.max(when(is_historical, col("issuedate")))
    return struct(
        lit(is_training).alias("is_training"),
        days_between(last_loan_date, lit(as_utc(as_of))).alias("days_unused"),
        *(
            count_if(is_historical & issued_within(as_of, n)).alias(f"loans_{n}")
            for n in _LOOKBACK_MONTHS
        ),
        (count_if(~is_historical & in_label_window) == 0).alias("went_idle"),
    )


def _build_examples(loans: DataFrame, copies: DataFrame, cutoff: datetime) -> DataFrame:
    """Build examples for previously lent copies: six months before the cutoff for training, and at it for scoring."""
    snapshots = array(
        _aggregate_features_as_of(
            months_before(cutoff, _IDLE_MONTHS), issued_by(cutoff), is_training=True
        ),
        _aggregate_features_as_of(cutoff, lit(True), is_training=False),
    )
    copy_features = materialize(
        loans.select("issue_id", "itemnumber", "issuedate")
        .dropna()
        .distinct()
        .groupBy("itemnumber")
        .agg(snapshots.alias("views"))
        .join(copies, "itemnumber")
        .select("itemnumber", "biblionumber", inline("views"))
        .filter(col("days_unused").isNotNull())
    )
    join_keys = ["biblionumber", "is_training"]
    rates = (avg(f"loans_{n}").alias(f"title_rate_{n}") for n in _LOOKBACK_MONTHS)
    title_features = copy_features.groupBy(*join_keys).agg(
        count("*").alias("lent_copies"), *rates
    )
    return materialize(
        lookup_join(copy_features, title_features, join_keys)
    ).withColumns(
        {"features": log1p_vector(_FEATURES), "label": col("went_idle").cast("double")}
    )


def predict_idle_copies(
    loans: DataFrame, copies: DataFrame, cutoff: datetime, path: str
) -> DataFrame:
    """Return ``idle_score`` (probability of no further loan) and the ``went_idle`` label per copy lent by ``cutoff``.

    The model is trained on outcomes from the six months before the cutoff. It is saved under ``path`` with
    its ROC AUC.
    """
    examples = _build_examples(loans, copies, cutoff)
    estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    estimator.fit(
        add_smoothing_examples(examples.filter("is_training"), len(_FEATURES))
    ).save(f"{path}/model")

    predictions = LogisticRegressionModel.load(f"{path}/model").transform(
        examples.filter(~col("is_training"))
    )
    idle_score = vector_to_array(col("probability"))[1].alias("idle_score")
    # The evaluator sorts all distinct scores, so quantize them to steps of 1/10,000.
    auc = BinaryClassificationEvaluator().evaluate(
        predictions.withColumn("rawPrediction", rint(idle_score * 10_000))
    )
    report_metrics(loans.sparkSession, path, {"area_under_roc": auc})
    return predictions.select("itemnumber", "biblionumber", "went_idle", idle_score)
