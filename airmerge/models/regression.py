"""Grouped ordinary least squares regression with two predictors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airmerge.functions.numeric import correlation
from airmerge.functions.sql import literal, aliased_columns

MIN_SAMPLES = 10
MAX_COLLINEARITY = 0.999


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], response: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Regress ``response`` on two predictors per group. All three must be non-null.

    ``predictors`` maps each slope's output column name to its predictor. Returns ``n_samples``,
    ``intercept``, the two slopes and ``rmse``. The fit is null if the group is too small, a
    predictor is constant or the predictors are collinear. It is solved in closed form from centred
    moments, computed in a single aggregation.
    """
    (slope_a, a), (slope_b, b) = predictors.items()
    moments = {f"mean_{name}": f"avg({name})" for name in "aby"}
    moments |= {
        p + q: f"covar_pop({p}, {q})" for p, q in ("aa", "ab", "bb", "ay", "by", "yy")
    }
    can_fit = (
        f"n_samples >= {MIN_SAMPLES} AND abs(_overlap) <= {literal(MAX_COLLINEARITY)}"
    )
    return (
        df.select(*keys, *aliased_columns(a=a, b=b, y=response))
        .groupBy(*keys)
        .agg(
            correlation("a", "b").alias("_overlap"),
            *aliased_columns(n_samples="count(*)", **moments),
        )
        .selectExpr("*", f"IF({can_fit}, aa * bb - ab * ab, NULL) AS _determinant")
        .selectExpr(
            "*",
            f"try_divide(ay * bb - `by` * ab, _determinant) AS {slope_a}",
            f"try_divide(`by` * aa - ay * ab, _determinant) AS {slope_b}",
        )
        .selectExpr(
            *keys,
            "n_samples",
            f"mean_y - {slope_a} * mean_a - {slope_b} * mean_b AS intercept",
            slope_a,
            slope_b,
            f"sqrt(abs(yy - {slope_a} * ay - {slope_b} * `by`)) AS rmse",
        )
    )
