"""Per-location demand models: daily forecasts, next-day hot spot prediction and Poisson rate ratios."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr

from hailgrid.functions.expressions import sql_double
from hailgrid.functions.statistics import SIGNIFICANT_SCORE
from hailgrid.workspace import materialize

_MOST_STEPS = 200


def forecast(locations: DataFrame, training_weeks: int) -> DataFrame:
    """Return ``actual`` and ``predicted`` for each day ``z`` of a location's ``series`` after the training weeks.

    Log counts are decomposed into a level, weekday effects and a weekly trend. Training on whole weeks makes the
    three orthogonal, so each has a closed form. James-Stein shrinkage reduces the effects and trend by the share
    of their variance attributable to noise, which avoids overfitting low-volume locations.
    """
    if training_weeks < 2:
        raise ValueError("A trend needs at least two training weeks")
    days = 7 * training_weeks
    mean_week = (training_weeks - 1) / 2
    week_sum_squares = sql_double(
        7 * sum((week - mean_week) ** 2 for week in range(training_weeks))
    )
    week = f"(z div 7 - {sql_double(mean_week)})"

    def sum_sql(term: str, indices: str = f"sequence(0, {days - 1})") -> str:
        return f"aggregate({indices}, 0D, (total, z) -> total + {term})"

    def shrinkage(explained_ss: str, num_params: int) -> str:
        return f"coalesce(greatest(0, 1 - try_divide({num_params} * noise, {explained_ss})), 0)"

    weekday_mean = (
        sum_sql("logs[z]", f"sequence(weekday, {days - 1}, 7)") + f" / {training_weeks}"
    )
    estimate = f"level + {shrinkage('by_weekday', 6)} * effects[z % 7] + {shrinkage('by_trend', 2)} * slope * {week}"
    return (
        locations.selectExpr(
            "*", f"transform(slice(series, 1, {days}), count -> log1p(count)) AS logs"
        )
        .selectExpr("*", f"{sum_sql('logs[z]')} / {days} AS level")
        .selectExpr(
            "*", f"{sum_sql(f'{week} * logs[z]')} / {week_sum_squares} AS slope"
        )
        .selectExpr(
            "*",
            f"transform(sequence(0, 6), weekday -> {weekday_mean} - level) AS effects",
        )
        .selectExpr("*", f"{sum_sql('pow(effects[z % 7], 2)')} AS by_weekday")
        .selectExpr("*", f"slope * slope * {week_sum_squares} AS by_trend")
        .selectExpr(
            "*",
            f"abs({sum_sql('pow(logs[z] - level, 2)')} - by_weekday - by_trend) / {days - 8} AS noise",
        )
        .selectExpr("*", f"explode(sequence({days}, size(series) - 1, 1)) AS z")
        .selectExpr(
            "x",
            "y",
            "z",
            "series[z] AS actual",
            f"expm1(greatest({estimate}, 0)) AS predicted",
        )
    )


def hot_spot_probabilities(scores: DataFrame, training_days: int) -> DataFrame:
    """Predict the ``probability`` that a location ``is_hot`` for each ``day`` (0-based) after the training days.

    ``scores`` holds the Gi* ``score`` of every location on every day. The model is a logistic regression on how
    often the location was hot recently and on the same weekday, and how far its mean score is from the threshold.
    Features use only preceding days and default to 0 when there is no history. Every training day is used.
    """
    window = "PARTITION BY x, y ORDER BY day"
    month, week, yesterday = (
        f"OVER ({window} ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"
        for days in (28, 7, 1)
    )
    weekday = "OVER (PARTITION BY x, y, day % 7 ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    log_odds = [
        f"ln((count_if(is_hot) {frame} + 0.25D) / (count_if(NOT is_hot) {frame} + 0.25D))"
        for frame in (month, week, yesterday, weekday)
    ]
    margin = f"(avg(score) {month} - {sql_double(SIGNIFICANT_SCORE)}) / (stddev_pop(score) {month} + 0.05D)"
    margin = f"coalesce({margin}, 0)"
    # Quantize features to steps of 0.25 so that similar rows aggregate into one weighted training row.
    terms = ", ".join(
        f"rint(4 * {term}) / 4"
        for term in (*log_odds, f"least(greatest({margin}, -6), 6)")
    )
    examples = materialize(
        scores.selectExpr("x", "y", "day", "is_hot", f"array({terms}) AS terms")
    )
    training = (
        examples.filter(f"day < {training_days}")
        .groupBy("terms", expr("double(is_hot) AS label"))
        .count()
    )
    features = array_to_vector(col("terms"))
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-5, maxIter=_MOST_STEPS, tol=1e-4
    )
    model = estimator.fit(materialize(training).withColumn("features", features))
    if model.summary.totalIterations >= _MOST_STEPS:
        raise ArithmeticError(
            f"The logistic regression did not converge in {_MOST_STEPS} steps"
        )
    weighted_terms = (
        col("terms")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    probability = (1 / (1 + exp(-sum(weighted_terms, model.intercept)))).alias(
        "probability"
    )
    return examples.filter(f"day >= {training_days}").select(
        "x", "y", "day", "is_hot", probability
    )


def fit_poisson_rates(
    locations: DataFrame, flags: Sequence[str], penalty: float = 1.0
) -> dict[str, tuple[int, float]]:
    """Fit a ridge Poisson regression of ``pickups`` on a few 0/1 indicator columns.

    Returns the row count and rate ratio for ``intercept`` and each flag, or an empty dict if there are no
    pickups. The fit needs only the totals for each combination of flags, which are aggregated in Spark.
    """
    totals = locations.groupBy(*flags).agg(count("*"), F.sum("pickups"))
    table = np.array(sorted(totals.collect()), float).reshape(-1, len(flags) + 2)
    design = np.column_stack([np.ones(len(table)), table[:, :-2]])
    exposure = table[:, -2]
    counts = table[:, -1]
    if counts.sum() == 0:
        return {}
    ridge = np.diag([0.0] + [penalty] * len(flags))
    coefs = np.array([np.log(counts.sum() / exposure.sum())] + [0.0] * len(flags))
    for _ in range(_MOST_STEPS):
        expected = exposure * np.exp(design @ coefs)
        step = np.linalg.solve(
            design.T * expected @ design + ridge,
            design.T @ (counts - expected) - ridge @ coefs,
        )
        # A full Newton step overshoots far from the optimum, so damp it to change each log rate by at most 1.
        coefs += step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-8:
            break
    else:
        raise ArithmeticError(
            f"The Poisson regression did not converge in {_MOST_STEPS} steps"
        )
    return {
        term: (int(row_count), float(rate_ratio))
        for term, row_count, rate_ratio in zip(
            ["intercept", *flags], exposure @ design, np.exp(coefs)
        )
    }
