"""Ridge logistic regression that predicts a feed's data loss rate from its settings."""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    zeroifnull,
)

FEATURE_COLUMNS = ("buffer_size", "produce_ms", "send_ms")
# The L2 penalty applies to the coefficients but not to the intercept at index 0.
_PENALTY = np.diag([0.0] + [1.0] * len(FEATURE_COLUMNS))
_TOLERANCE = 1e-7
_ROUNDING = 1e-12


class _Objective(NamedTuple):
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def count_losses(feeds: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the `examples` and `lost` counts for each feed with positive settings.

    All values from a feed have the same features, so these two counts are sufficient statistics.
    """
    return (
        feeds.filter(least(*FEATURE_COLUMNS) > 0)
        .join(audit, "feed_id", "left")
        .select(
            "feed_id",
            *FEATURE_COLUMNS,
            zeroifnull("produced").alias("examples"),
            zeroifnull("lost").alias("lost"),
        )
    )


def fit(counts: DataFrame) -> list[float] | None:
    """Return the fitted intercept and coefficients, or None unless both outcomes occur.

    Pass a materialized table: Newton's method takes a few iterations of one aggregation each. A
    step that does not lower the objective is halved. The objective is strictly convex, so the step
    size converges to zero.
    """
    examples, lost = counts.agg(F.sum("examples"), F.sum("lost")).first()
    if not lost or lost == examples:
        return None
    weights = np.array(
        [np.log(lost / (examples - lost))] + [0.0] * len(FEATURE_COLUMNS)
    )
    current = _objective(counts, weights)
    step = np.linalg.solve(current.hessian, current.gradient)
    while np.abs(step).max() > _TOLERANCE:
        trial = _objective(counts, weights - step)
        if trial.value <= current.value * (1 + _ROUNDING):
            weights, current = weights - step, trial
            step = np.linalg.solve(current.hessian, current.gradient)
        else:
            step = step / 2
    return (weights - step).tolist()


def loss_probability(weights: list[float] | None) -> Column:
    """Return the predicted fraction of lost values for rows with the `FEATURE_COLUMNS`."""
    if weights is None:
        return lit(None).cast("double")
    return 1 / (1 + exp(-_log_odds(weights)))


def _features() -> list[Column]:
    return [lit(1.0), *(log(name) for name in FEATURE_COLUMNS)]


def _log_odds(weights: list[float]) -> Column:
    return sum(weight * feature for weight, feature in zip(weights, _features()))


def _objective(counts: DataFrame, weights: np.ndarray) -> _Objective:
    features = _features()
    examples = col("examples")
    lost = col("lost")
    log_odds, p = col("log_odds"), col("p")
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    residual = examples * p - lost
    curvature = examples * p * (1 - p)
    loss, gradient, upper_triangle = (
        counts.withColumn("log_odds", _log_odds(weights.tolist()))
        .withColumn("p", 1 / (1 + exp(-log_odds)))
        .agg(
            F.sum(examples * softplus - lost * log_odds),
            array(*(F.sum(residual * feature) for feature in features)),
            array(*(F.sum(curvature * features[i] * features[j]) for i, j in pairs)),
        )
        .first()
    )
    hessian = np.zeros_like(_PENALTY)
    for (i, j), value in zip(pairs, upper_triangle):
        hessian[i, j] = hessian[j, i] = value
    return _Objective(
        loss + weights @ _PENALTY @ weights / 2,
        gradient + _PENALTY @ weights,
        hessian + _PENALTY,
    )
