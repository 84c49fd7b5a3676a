"""Forecast next month's checkouts per title using linear regression on recent loan counts and number of copies."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, expm1, greatest, lit, log1p, sqrt

from shelfstats.functions.times import months_before
from shelfstats.models.common import (
    log1p_vector,
    report_metrics,
    add_smoothing_examples,
)
from shelfstats.operators.holdings import item_counts
from shelfstats.operators.loans import (
    get_latest_loan_dates,
    issued_by,
    issued_within,
    filter_recent_loans,
)
from shelfstats.workspace import materialize

_LOOKBACK_MONTHS = (1, 2, 3, 6, 12)


def _lookback_counts(as_of: datetime, prefix: str) -> list[Column]:
    return [
        count_if(issued_by(as_of) & issued_within(as_of, n)).alias(f"{prefix}_{n}")
        for n in _LOOKBACK_MONTHS
    ]


def _feature_vector(prefix: str) -> Column:
    return log1p_vector(["items_total", *(f"{prefix}_{n}" for n in _LOOKBACK_MONTHS)])


def _rmsle(forecast_col: str) -> Column:
    return sqrt(avg((log1p(forecast_col) - log1p("actual")) ** 2))


def forecast_checkouts(
    loans: DataFrame, copies: DataFrame, cutoff: datetime, eval_end: datetime, path: str
) -> DataFrame:
    """Return each title's ``forecast`` for the month after ``cutoff``, ``last_month`` and ``actual`` to ``eval_end``.

    The model is trained to predict the last month before the cutoff from the preceding year. It is saved under
    ``path`` with its RMSLE and that of a naive baseline that repeats the last month.
    """
    train_as_of = months_before(cutoff, 1)
    actual = count_if(~issued_by(cutoff) & issued_by(eval_end)).alias("actual")
    counts = (
        get_latest_loan_dates(
            filter_recent_loans(loans, train_as_of, max(_LOOKBACK_MONTHS)), copies
        )
        .groupBy("biblionumber")
        .agg(
            *_lookback_counts(train_as_of, "then"),
            *_lookback_counts(cutoff, "now"),
            actual,
        )
    )
    titles = materialize(
        item_counts(copies).join(counts, "biblionumber", "left").fillna(0)
    )

    examples = titles.withColumns(
        {"features": _feature_vector("then"), "label": log1p("now_1")}
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    estimator.fit(add_smoothing_examples(examples, len(_LOOKBACK_MONTHS) + 1)).save(
        f"{path}/model"
    )

    predictions = LinearRegressionModel.load(f"{path}/model").transform(
        titles.withColumn("features", _feature_vector("now"))
    )
    forecast = greatest(expm1("prediction"), lit(0.0)).alias("forecast")
    result = predictions.select(
        "biblionumber", col("now_1").alias("last_month"), "actual", forecast
    )
    error_metrics = _rmsle("forecast").alias("model_error"), _rmsle("last_month").alias(
        "baseline_error"
    )
    report_metrics(
        loans.sparkSession, path, result.agg(*error_metrics).first().asDict()
    )
    return result
