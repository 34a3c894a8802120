"""Log-normal mode fitting for particle size scans.

Each scan is a small, independent non-linear fit. Levenberg-Marquardt steps are vectorised across
all scans in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airmerge.functions.size_bins import particles_per_bin

MAX_MODES = 3

# Atmospheric modes have geometric standard deviations within these limits.
WIDTH_LIMITS = (1.2, 2.5)

# Error is assumed to grow with the count, above a floor of this fraction of the scan's peak.
_NOISE_FLOOR = 0.05

# A fit converges when the relative change in loss is within tolerance, or the loss is negligible.
_CONVERGENCE_TOLERANCE = 1e-4
_EPSILON = 1e-9

_RESULT_SCHEMA = (
    "mode_no INT, n_modes INT, number DOUBLE, diameter_nm DOUBLE, geometric_sd DOUBLE,"
    " relative_error DOUBLE"
)


def _evaluate_modes(modes: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate modes ``(ln height, centre, width)`` at ``x``, returning values and z-scores."""
    z = (x[:, None] - modes[..., 1:2]) / modes[..., 2:]
    return np.exp(modes[..., :1] - z * z / 2), z


def _weighted_squared_error(
    modes: np.ndarray, x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.square((y - _evaluate_modes(modes, x)[0].sum(axis=1)) * weights).sum(
        axis=1
    )


def _gauss_newton_step(modes, x, y, weights, damping) -> np.ndarray:
    """Take a damped Gauss-Newton step, clamping centres to the scan and widths to their limits."""
    curves, z = _evaluate_modes(modes, x)
    derivatives = np.stack(
        [curves, curves * z / modes[..., 2:], curves * z * z / modes[..., 2:]], 2
    )
    jacobian = derivatives.reshape(len(x), -1, x.shape[1]) * weights[:, None]
    gradient = jacobian @ ((y - curves.sum(axis=1)) * weights)[..., None]
    normal_matrix = jacobian @ jacobian.transpose(0, 2, 1)
    normal_matrix += np.eye(normal_matrix.shape[1]) * (
        normal_matrix * damping[:, None, None] + 1e-9
    )
    updated = modes + np.linalg.solve(normal_matrix, gradient).reshape(modes.shape)
    updated[..., 0] = updated[..., 0].clip(-12, 1)
    updated[..., 1] = updated[..., 1].clip(x[:, :1], x[:, -1:])
    updated[..., 2] = updated[..., 2].clip(*np.log10(WIDTH_LIMITS))
    return updated


def _refine_modes(modes, x, y, weights) -> tuple[np.ndarray, np.ndarray]:
    loss = _weighted_squared_error(modes, x, y, weights)
    damping = np.full(len(x), 0.1)
    active = np.arange(len(x))
    while len(active):
        scans = x[active], y[active], weights[active]
        trial = _gauss_newton_step(modes[active], *scans, damping[active])
        trial_loss = _weighted_squared_error(trial, *scans)
        loss_reduction = loss[active] - trial_loss
        improved = loss_reduction > 0
        modes[active[improved]], loss[active[improved]] = (
            trial[improved],
            trial_loss[improved],
        )
        damping[active] *= np.where(improved, 0.3, 4)
        active = active[
            np.abs(loss_reduction) > _CONVERGENCE_TOLERANCE * (loss[active] + _EPSILON)
        ]
    return modes, loss


def _init_modes(
    n_modes: int, x: np.ndarray, y: np.ndarray, bin_weights: np.ndarray
) -> np.ndarray:
    """Initialise ``n_modes`` modes at evenly spaced quantiles, weighted by ``bin_weights``."""
    cdf = bin_weights.cumsum(axis=1) / bin_weights.sum(axis=1, keepdims=True)
    bin_idx = (cdf[:, None] >= ((np.arange(n_modes) + 0.5) / n_modes)[:, None]).argmax(
        axis=2
    )
    log_heights = np.log(np.take_along_axis(y, bin_idx, 1).clip(_NOISE_FLOOR))
    return np.stack(
        [log_heights, np.take_along_axis(x, bin_idx, 1), np.full(bin_idx.shape, 0.18)],
        axis=2,
    )


def _select_modes_by_bic(
    x: np.ndarray, y: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Fit 1 to ``MAX_MODES`` modes and select the lowest Bayesian information criterion (BIC)."""
    # Weight by a moving average: using each count's own noisy value would favour low counts.
    padded = np.pad(y.clip(0), ((0, 0), (1, 1)), mode="edge")
    smoothed = (padded[:, :-2] + padded[:, 1:-1] + padded[:, 2:]) / 3
    weights = valid_mask / (smoothed + _NOISE_FLOOR)
    n_bins = valid_mask.sum(axis=1)
    best_modes = np.full((len(x), MAX_MODES, 3), np.nan)
    best_bic = np.full(len(x), np.inf)
    for n_modes in range(1, MAX_MODES + 1):
        for bin_weights in (smoothed * valid_mask, valid_mask):
            modes, loss = _refine_modes(
                _init_modes(n_modes, x, y, bin_weights), x, y, weights
            )
            bic = n_bins * np.log(loss / n_bins + 1e-6) + 3 * n_modes * np.log(n_bins)
            improved = (bic < best_bic) & ((n_modes == 1) | (5 * n_modes <= n_bins))
            best_modes[improved, :n_modes], best_bic[improved] = (
                modes[improved],
                bic[improved],
            )
    return np.take_along_axis(best_modes, best_modes[..., 1:2].argsort(axis=1), 1)


def _fit_batch(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    n_bins = batch["x"].value_lengths().to_numpy()
    # Pad shorter scans by repeating their last bin. The padding gets zero weight.
    positions = np.arange(n_bins.max())
    valid_mask = positions < n_bins[:, None]
    flat_idx = (n_bins.cumsum() - n_bins)[:, None] + np.minimum(
        positions, n_bins[:, None] - 1
    )
    x = np.log10(batch["x"].flatten().to_numpy()[flat_idx])
    counts = batch["y"].flatten().to_numpy()[flat_idx]
    peaks = counts.max(axis=1)
    y = counts / peaks[:, None]

    modes = _select_modes_by_bic(x, y, valid_mask)
    residuals = (y - np.nansum(_evaluate_modes(modes, x)[0], axis=1)) * valid_mask
    errors = np.linalg.norm(residuals, axis=1) / np.linalg.norm(y * valid_mask, axis=1)
    is_fitted = ~np.isnan(modes[..., 0])
    scan_idx, mode_idx = is_fitted.nonzero()
    log_height, centre, width = modes[is_fitted].T
    return pa.record_batch(
        {
            **{key: batch[key].take(scan_idx) for key in keys},
            "mode_no": pa.array(mode_idx + 1, pa.int32()),
            "n_modes": pa.array(is_fitted.sum(axis=1)[scan_idx], pa.int32()),
            "number": peaks[scan_idx] * np.exp(log_height) * width * np.sqrt(2 * np.pi),
            "diameter_nm": 10**centre,
            "geometric_sd": 10**width,
            "relative_error": errors[scan_idx],
        }
    )


def _null_fit_batch(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    zeros = np.zeros(len(batch), np.int32)
    nulls = pa.nulls(len(batch), pa.float64())
    names = [*keys, *(column.split()[0] for column in _RESULT_SCHEMA.split(","))]
    return pa.record_batch(
        [*batch.select(keys).columns, zeros, zeros, *[nulls] * 4], names
    )


def fit_modes(scans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each scan to convergence and return one row per mode, numbered by ascending diameter.

    Each mode has a ``number`` concentration per cubic centimetre, a median ``diameter_nm`` and a
    ``geometric_sd``. ``relative_error`` is the scan's residual norm divided by the norm of its
    counts. A scan with no positive count yields one row with ``mode_no`` and ``n_modes`` set to 0.
    """

    def fit_batches(batches):
        for batch in batches:
            has_counts = batch["counted"].to_numpy(zero_copy_only=False)
            if has_counts.any():
                yield _fit_batch(batch.filter(has_counts), keys)
            yield _null_fit_batch(batch.filter(~has_counts), keys)

    distributions = scans.withColumn(
        "_bins", particles_per_bin("diameters", "counts")
    ).selectExpr(
        *keys,
        "_bins.diameter AS x",
        "_bins.count AS y",
        "array_max(_bins.count) > 0 AS counted",
    )
    return distributions.mapInArrow(
        fit_batches, f"{scans.select(*keys).schema.toDDL()}, {_RESULT_SCHEMA}"
    )
