"""Rank-2 non-negative matrix factorisation (NMF) of a tall table.

The optimal unconstrained rank-2 fit lies in the plane spanned by the two leading eigenvectors of
the columns' Gram matrix. The two extreme non-negative directions in that plane almost always fit
equally well. Otherwise they are refined by alternating least squares, with one aggregation per
iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from airmerge.functions.sql import literal

# Stop when the error is within tolerance of the unconstrained optimum, or an iteration improves it
# by no more than _MIN_IMPROVEMENT. Both thresholds are relative to the table's sum of squares.
_CONVERGENCE_TOLERANCE = 5e-4
_MIN_IMPROVEMENT = 1e-7

_PROFILE_ITERATIONS = 200
_EPSILON = 1e-12


def _cross_products(
    df: DataFrame, left: Sequence[str], right: Sequence[str]
) -> np.ndarray:
    sums = df.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0D)" for a in left for b in right)
    ).head()
    return np.array(sums).reshape(len(left), len(right))


def _normalise_profiles(profiles: np.ndarray) -> np.ndarray:
    profiles = np.where(profiles > _EPSILON * profiles.max(), profiles, 0.0)
    totals = profiles.sum(axis=1, keepdims=True)
    return np.where(
        totals > 0, profiles / np.where(totals > 0, totals, 1), 1 / profiles.shape[1]
    )


def _extreme_profiles(gram: np.ndarray) -> np.ndarray:
    v1 = np.abs(np.linalg.eigh(gram).eigenvectors[:, -1])
    complement = np.linalg.svd(v1[None]).Vh[1:]
    v2 = (
        np.linalg.eigh(complement @ gram @ complement.T).eigenvectors[:, -1]
        @ complement
    )
    # Each column's coefficient is non-negative within pi/2 of that column's angle.
    column_angles = np.arctan2(v2, v1)[np.hypot(v1, v2) > _EPSILON]
    angles = np.array(
        [column_angles.max() - np.pi / 2, column_angles.min() + np.pi / 2]
    )
    return _normalise_profiles(
        np.outer(np.cos(angles), v1) + np.outer(np.sin(angles), v2)
    )


def _with_factor_weights(
    df: DataFrame, columns: Sequence[str], profiles: np.ndarray
) -> DataFrame:
    """Add each row's non-negative least squares factor weights as ``_s0`` and ``_s1``.

    If an unconstrained weight is negative, it is set to zero and the other is refitted alone.
    """

    def dot(weights: np.ndarray) -> str:
        return " + ".join(
            f"{name} * {literal(float(w))}" for name, w in zip(columns, weights)
        )

    unconstrained = np.linalg.pinv(profiles).T
    single_factor = profiles / np.square(profiles).sum(axis=1, keepdims=True)
    return df.selectExpr(
        "*", *(f"{dot(unconstrained[i])} AS _free{i}" for i in (0, 1))
    ).selectExpr(
        "*",
        *(
            f"IF(_free{1 - i} < 0, {dot(single_factor[i])}, greatest(_free{i}, 0D)) _s{i}"
            for i in (0, 1)
        ),
    )


def fit_two_factors(df: DataFrame, columns: Sequence[str], order_by: str) -> np.ndarray:
    """Fit a rank-2 NMF to ``columns`` and return the two factor profiles, each summing to 1.

    Profiles are sorted by descending contribution to the ``order_by`` column. ``df`` is scanned
    once per iteration, so it should be materialized.
    """
    gram = _cross_products(df, columns, columns)
    sum_squares = np.trace(gram)
    min_error = np.linalg.eigvalsh(gram)[:-2].sum()
    profiles = _extreme_profiles(gram)
    prev_error = np.inf
    while True:
        weight_cols = ["_s0", "_s1"]
        sums = _cross_products(
            _with_factor_weights(df, columns, profiles),
            weight_cols,
            ["1", *weight_cols, *columns],
        )
        weight_sums = sums[:, 0]
        weight_gram = sums[:, 1:3]
        cross_terms = sums[:, 3:]
        error = (
            sum_squares
            - 2 * np.sum(cross_terms * profiles)
            + np.sum(weight_gram * (profiles @ profiles.T))
        )
        converged = error - min_error <= _CONVERGENCE_TOLERANCE * sum_squares
        if converged or prev_error - error <= _MIN_IMPROVEMENT * sum_squares:
            contributions = weight_sums * profiles[:, list(columns).index(order_by)]
            return profiles[np.argsort(-contributions, kind="stable")]
        for factor in [*np.flatnonzero(np.diag(weight_gram))] * _PROFILE_ITERATIONS:
            step = (cross_terms[factor] - weight_gram[factor] @ profiles) / weight_gram[
                factor, factor
            ]
            profiles[factor] = np.maximum(profiles[factor] + step, 0)
        profiles = _normalise_profiles(profiles)
        prev_error = error


def split_by_factor(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], profiles: np.ndarray
) -> DataFrame:
    """Expand each row into one per ``factor`` (1 and 2), with its contribution to each column."""
    stack_args = (
        ", ".join(
            [
                str(index + 1),
                *(f"_s{index} * {literal(float(coef))}" for coef in profile),
            ]
        )
        for index, profile in enumerate(profiles)
    )
    return _with_factor_weights(df, columns, profiles).selectExpr(
        *id_cols, f"stack(2, {', '.join(stack_args)}) AS (factor, {', '.join(columns)})"
    )
