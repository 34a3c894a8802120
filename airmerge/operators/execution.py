"""Control over how often, and on how many tasks, a DataFrame is computed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from airmerge.session import get_checkpoint_dir, get_task_count

# The most rows of a narrow lookup table that are sent to every executor.
BROADCAST_ROWS = 1_000_000


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once and keep them in the shared checkpoint folder, safe from executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out to all cores ahead of work that is far larger than their size suggests.

    Adaptive execution sizes tasks by bytes, and would leave such rows to very few of them.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def apply_in_time_order(
    rows: DataFrame,
    groups: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``function`` with each group as an Arrow table sorted by ``ts``.

    The caller must make sure that the groups are bounded in size.
    """

    def apply(table):
        # Times arrive labelled with the session's zone, but are only accepted back as UTC.
        in_utc = table["ts"].cast(pa.timestamp("us", "UTC"))
        table = table.set_column(table.column_names.index("ts"), "ts", in_utc)
        return function(table.sort_by("ts"))

    return rows.groupBy(*groups).applyInArrow(apply, schema)
