"""Iterative sigma clipping to convergence, for groups of any size.

Small groups are clipped in memory in a single task. Large groups are aggregated into the moments of
narrow value bins (``_slab``) and clipped bin by bin. This is exact unless a clipping threshold falls
inside a bin, in which case that bin is re-read as individual values. It usually takes two passes
over the data, regardless of the number of clipping iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns
from airmerge.operators.execution import BROADCAST_ROWS, materialize
from airmerge.operators.joins import lookup_join

# Groups up to this size are processed in a single task without binning.
MAX_VALUES_PER_TASK = 500_000

_RESULT_FIELDS = {
    "n_values": "BIGINT",
    "n_kept": "BIGINT",
    "n_rounds": "INT",
    "mean": "DOUBLE",
    "sd": "DOUBLE",
}
_MOMENTS = {
    "_n": "count(*)",
    "_mean": "avg(_value)",
    "_variance": "var_pop(_value)",
    "_low": "min(_value)",
    "_high": "max(_value)",
}


def _clip_bins(bins: np.ndarray, sigmas: float) -> tuple[dict, list[int]]:
    """Sigma-clip ``bins``, an array with one row per ``_MOMENTS`` entry and a last row of bin IDs.

    Returns the statistics and the IDs of bins that straddle a threshold. If there are any such
    bins, the statistics are approximate.
    """
    n_values = bins[0].sum()
    n_rounds = 0
    boundary_bins = []
    while True:
        counts, means, variances, lows, highs, bin_ids = bins
        mean = np.average(means, weights=counts)
        sd = np.sqrt(np.average(variances + np.square(means - mean), weights=counts))
        if lows.min() == highs.max():
            sd = 0.0
            break
        mean_inside = np.abs(means - mean) <= sigmas * sd
        all_inside = np.maximum(mean - lows, highs - mean) <= sigmas * sd
        all_outside = np.maximum(lows - mean, mean - highs) > sigmas * sd
        boundary_bins += bin_ids[~all_inside & ~all_outside].astype(int).tolist()
        if mean_inside.all():
            break
        bins = bins[:, mean_inside]
        n_rounds = n_rounds + 1
    result = [
        int(n_values),
        int(counts.sum()),
        pa.scalar(n_rounds, pa.int32()),
        mean,
        sd,
    ]
    return {name: [value] for name, value in zip(_RESULT_FIELDS, result)}, boundary_bins


def _result_schema(values: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(
        [values.select(*keys).schema.toDDL(), *map(" ".join, _RESULT_FIELDS.items())]
    )


def _clip_in_memory(values: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    def clip_group(table):
        samples = np.sort(table["_value"].to_numpy())
        result, _ = _clip_bins(
            np.stack(np.broadcast_arrays(1.0, samples, 0.0, samples, samples, 0.0)),
            sigmas,
        )
        return pa.table({**{key: table[key][:1] for key in keys}, **result})

    return values.groupBy(*keys).applyInArrow(clip_group, _result_schema(values, keys))


def _clip_distributed(
    values: DataFrame, keys: Sequence[str], sigmas: float, broadcast: bool
) -> DataFrame:
    def clip_group(table):
        bins = np.stack([table[name].to_numpy() for name in [*_MOMENTS, "_slab"]])
        result, boundary_bins = _clip_bins(bins, sigmas)
        # The exact thresholds may differ slightly from the estimates, so expand adjacent bins too.
        bins_to_expand = {
            bin_id + offset for bin_id in boundary_bins for offset in (-1, 0, 1)
        }
        bins_to_expand.update(
            table["_slab"].filter(table["_single"].is_valid()).unique().to_pylist()
        )
        progress = {
            "_done": [not boundary_bins],
            "_open": pa.array([sorted(bins_to_expand)], pa.list_(pa.int64())),
        }
        return pa.table({**{key: table[key][:1] for key in keys}, **result, **progress})

    def join_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
        return lookup_join(
            df, groups, keys, "inner", broadcast=broadcast, spread_by="_value"
        )

    # Use about sqrt(n) bins per interquartile range, widening towards the tails. Neither the bin
    # count nor the number of values in expanded bins then grows faster than sqrt(n).
    quartiles = "percentile_approx(_value, array(0.25, 0.5, 0.75), 100)"
    scales = values.groupBy(*keys).agg(
        *aliased_columns(_fineness="sqrt(count(*))", _q=quartiles)
    )
    distance = "abs(_value - _q[1]) / IF(_q[2] > _q[0], _q[2] - _q[0], 1D)"
    bin_expr = f"floor(sign(_value - _q[1]) * log1p({distance}) * _fineness)"
    binned = join_groups(values, materialize(scales)).selectExpr(
        *keys, "_value", f"{bin_expr} AS _slab"
    )

    schema = f"{_result_schema(values, keys)}, _done BOOLEAN, _open ARRAY<BIGINT>"
    pending = binned.selectExpr("*", "CAST(array() AS ARRAY<BIGINT>) AS _open")
    results = None
    while True:
        value_key = aliased_columns(
            _single="IF(array_contains(_open, _slab), _value, NULL)"
        )
        bin_stats = pending.groupBy(*keys, "_slab", *value_key).agg(
            *aliased_columns(**_MOMENTS)
        )
        state = materialize(bin_stats.groupBy(*keys).applyInArrow(clip_group, schema))
        converged = state.filter("_done")
        unconverged = state.filter("NOT _done")
        results = converged if results is None else results.union(converged)
        if unconverged.isEmpty():
            return results.drop("_done", "_open")
        pending = join_groups(binned, unconverged.select(*keys, "_open"))


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float = 3.0,
    task_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` standard deviations from their group's mean.

    Returns ``n_values``, ``n_kept``, ``n_rounds`` (iterations that removed values), and the ``mean``
    and population ``sd`` of the remaining values. Keys must not be null.
    """
    if sigmas <= 1:
        raise ValueError(
            "clipping at one standard deviation or less can remove every value"
        )
    values = materialize(
        df.selectExpr(*keys, f"double({value_col}) AS _value").filter(
            "_value IS NOT NULL"
        )
    )
    large_groups = values.groupBy(*keys).count().filter(f"count > {task_values}")
    n_large_groups = large_groups.count()
    if n_large_groups == 0:
        return _clip_in_memory(values, keys, sigmas)

    can_broadcast = n_large_groups <= BROADCAST_ROWS
    large_groups = materialize(large_groups)
    small_group_values, large_group_values = (
        lookup_join(
            values, large_groups, keys, how, broadcast=can_broadcast, spread_by="_value"
        )
        for how in ("anti", "semi")
    )
    large_group_stats = _clip_distributed(
        large_group_values, keys, sigmas, can_broadcast
    )
    return _clip_in_memory(small_group_values, keys, sigmas).unionByName(
        large_group_stats
    )
