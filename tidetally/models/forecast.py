"""Forecasts each word's next count with a single ridge autoregression shared by all words."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

LAGS = 3
RIDGE = 1.0


def fit(
    counts: DataFrame, first_period: int, last_period: int, lags: int = LAGS
) -> list[float]:
    """Fit the coefficients for lags 1 to `lags` on data from `first_period` to `last_period`.

    `counts` is sparse, with a row only where a word occurs. The normal equations sum products of
    two counts, so missing rows contribute nothing and the word-by-period grid is never densified.
    """
    word_window = Window.partitionBy("word").orderBy("period")
    lag_columns = {
        f"back_{lag}": F.max("cnt").over(word_window.rangeBetween(-lag, -lag))
        for lag in range(1, lags + 1)
    }
    lag_pairs = list(combinations_with_replacement(range(lags + 1), 2))
    products = [
        when(
            (col("period") + i).between(first_period + lags, last_period),
            col("cnt").cast("double") * col(f"back_{j - i}"),
        )
        for i, j in lag_pairs
    ]
    lagged = counts.withColumns({"back_0": col("cnt"), **lag_columns})
    sums = lagged.agg(*map(F.sum, products)).first()

    moments = np.zeros((lags + 1, lags + 1))
    for (i, j), total in zip(lag_pairs, sums):
        moments[i, j] = moments[j, i] = total or 0.0
    return np.linalg.solve(
        moments[1:, 1:] + RIDGE * np.eye(lags), moments[0, 1:]
    ).tolist()


def predict(
    counts: DataFrame, coefficients: list[float], last_period: int
) -> DataFrame:
    """Return `last_cnt` and the `forecast` for `last_period + 1` for each word in the lag window."""
    age = last_period - col("period")
    return (
        counts.filter(
            col("period").between(last_period - len(coefficients) + 1, last_period)
        )
        .groupBy("word")
        .agg(
            F.sum(when(age == 0, col("cnt")).otherwise(0)).alias("last_cnt"),
            F.sum(get(lit(coefficients), age.cast("int")) * col("cnt")).alias(
                "forecast"
            ),
        )
    )
