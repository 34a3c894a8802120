"""Stateful long-to-wide pivot for streams where a timestamp's readings span several batches.

Each instant's partial aggregates are stored in a NumPy record: its ``time``, a ``sum`` and a
``count`` per averaged name, and a ``max`` per other name. The records for each key and time chunk
are serialized into one binary value, both for the shuffle and for the state store.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

from airmerge.functions.clock import time_bucket_id, to_micros, overlapping_time_buckets
from airmerge.functions.sql import aliased_columns, index_of


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in sorted columns."""
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], is_boundary]))


def _merge_runs(records: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Merge each run of partial aggregates into one record."""
    merged = records[run_starts]
    for field, ufunc in (("sum", np.add), ("count", np.add), ("max", np.maximum)):
        merged[field] = ufunc.reduceat(records[field], run_starts)
    return merged


def _aggregate_and_pack(
    readings: pd.DataFrame, chunk_keys: list[str], record_dtype: np.dtype
) -> pd.DataFrame:
    """Aggregate readings to one record per instant, and serialize them into one row per chunk."""
    with_group_ids = readings.assign(_group=readings.groupby(chunk_keys).ngroup())
    sorted_pdf = with_group_ids.sort_values(["_group", "_time"])
    group_ids = sorted_pdf["_group"].to_numpy()
    times = sorted_pdf["_time"].to_numpy()
    slots = sorted_pdf[["_slot"]].to_numpy()
    values = sorted_pdf[["value"]].to_numpy()

    [n_means], [n_maxima] = record_dtype["sum"].shape, record_dtype["max"].shape
    has_value = (slots == np.arange(n_means + n_maxima)) & ~np.isnan(values)
    records = np.empty(len(sorted_pdf), record_dtype)
    records["time"], records["count"] = times, has_value[:, :n_means]
    records["sum"] = np.where(has_value[:, :n_means], values, 0)
    records["max"] = np.where(has_value[:, n_means:], values, -np.inf)

    run_starts = _find_run_starts(group_ids, times)
    chunks = np.split(
        _merge_runs(records, run_starts), _find_run_starts(group_ids[run_starts])[1:]
    )
    keys_pdf = sorted_pdf.iloc[_find_run_starts(group_ids)][chunk_keys]
    return keys_pdf.assign(_instants=[chunk.tobytes() for chunk in chunks])


def _merge_into_state(
    pdf_iter: Iterator[pd.DataFrame],
    state: GroupState,
    record_dtype: np.dtype,
    period_micros: int,
) -> np.ndarray:
    """Merge serialized records into a chunk's state and return all records in updated periods."""
    records = np.frombuffer(state.get[0] if state.exists else b"", record_dtype)
    updated_periods = np.empty(0, np.int64)
    for pdf in pdf_iter:
        new_records = np.frombuffer(b"".join(pdf["_instants"]), record_dtype)
        updated_periods = np.union1d(
            updated_periods, new_records["time"] // period_micros
        )
        records = np.concatenate([records, new_records])
        records = records[records["time"].argsort(kind="stable")]
        records = _merge_runs(records, _find_run_starts(records["time"]))
    state.update((records.tobytes(),))
    return records[np.isin(records["time"] // period_micros, updated_periods)]


def pivot_stream(
    readings: DataFrame,
    keys: Sequence[str],
    means: Sequence[str],
    maxima: Sequence[str],
    *,
    instant_seconds: float,
    emit_seconds: float,
    chunk_seconds: float,
) -> DataFrame:
    """Pivot to one row per key and instant, with the mean or maximum ``value`` of each ``name``.

    For every ``emit_seconds`` period that it updates, a batch emits all instants seen so far.
    Per-period aggregates can therefore be recomputed from that batch alone and replace the earlier
    result. A chained streaming aggregation could not do this, as it cannot retract values that a
    late reading has changed.

    Readings are pre-aggregated per instant before the shuffle, and state is partitioned by
    ``chunk_seconds``, so neither duplicate rows nor a long flight cause task skew.
    """
    period_micros = to_micros(emit_seconds)
    if to_micros(chunk_seconds) % period_micros:
        raise ValueError(
            f"the emitted period must divide the chunk of {chunk_seconds} s"
        )
    field_sizes = {"sum": len(means), "count": len(means), "max": len(maxima)}
    record_dtype = np.dtype(
        [("time", "i8"), *((field, "f8", (n,)) for field, n in field_sizes.items())]
    )
    agg_fields = {
        f"_{field}{i}": (field, i) for field, n in field_sizes.items() for i in range(n)
    }

    def pre_aggregate(pdf_iter):
        return (
            _aggregate_and_pack(pdf, [*keys, "_chunk"], record_dtype)
            for pdf in pdf_iter
            if len(pdf)
        )

    def update_state(key, pdf_iter, state):
        records = _merge_into_state(pdf_iter, state, record_dtype, period_micros)
        columns = {
            name: records[field][:, i] for name, (field, i) in agg_fields.items()
        }
        yield pd.DataFrame(
            {**dict(zip(keys, key)), "_time": records["time"], **columns}
        )

    key_schema = readings.select(*keys).schema.toDDL()
    agg_schema = ", ".join(f"{name} DOUBLE" for name in agg_fields)
    result_exprs = {
        name: f"try_divide(_sum{i}, _count{i})" for i, name in enumerate(means)
    }
    result_exprs |= {
        name: f"nullif(_max{i}, double('-inf'))" for i, name in enumerate(maxima)
    }
    time_columns = {
        "ts": time_bucket_id("ts", instant_seconds),
        "_chunk": overlapping_time_buckets("ts", chunk_seconds),
    }
    slot_expr = index_of("name", [*means, *maxima])
    return (
        readings.withColumns(time_columns)
        .selectExpr(
            *keys,
            "_chunk",
            "unix_micros(ts) AS _time",
            f"{slot_expr} AS _slot",
            "value",
        )
        .mapInPandas(pre_aggregate, f"{key_schema}, _chunk BIGINT, _instants BINARY")
        .groupBy(*keys, "_chunk")
        .applyInPandasWithState(
            update_state,
            outputStructType=f"{key_schema}, _time BIGINT, {agg_schema}",
            stateStructType="instants BINARY",
            outputMode="update",
            timeoutConf="NoTimeout",
        )
        .select(*keys, *aliased_columns(ts="timestamp_micros(_time)", **result_exprs))
    )
