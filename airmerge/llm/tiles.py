"""Split the cells of a similarity join into tiles to spread skewed cells across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airmerge.functions.sql import aliased_columns
from airmerge.llm.corpus import checkpoint_to_parquet


def assign_tiles(members_df: DataFrame) -> DataFrame:
    """Add ``tile`` and per-cell tile counts to rows of ``(node, cell, guest, load)``.

    ``load`` is the fraction of a tile's capacity that a row uses. ``guest`` rows must be compared
    with the cell's primary members but not with each other, so they are assigned to tiles in
    ``[own_tiles, all_tiles)``. Cells with no candidate pairs are dropped.
    """
    own_tiles = "ceil(sum(IF(guest, 0, load)))"
    agg_cols = aliased_columns(
        size="count(*)",
        own_tiles=own_tiles,
        all_tiles=f"{own_tiles} + ceil(sum(IF(guest, load, 0)))",
    )
    cells_df = (
        members_df.groupBy("cell")
        .agg(*agg_cols)
        .filter("size > 1 AND own_tiles > 0")
        .drop("size")
    )
    return members_df.join(checkpoint_to_parquet(cells_df), "cell").selectExpr(
        "*",
        "IF(guest, own_tiles + pmod(xxhash64(node), all_tiles - own_tiles),"
        " pmod(xxhash64(node), own_tiles)) AS tile",
    )


def _explode_tile_pairs(tiled_df: DataFrame, partners_expr: str) -> DataFrame:
    return tiled_df.selectExpr("*", f"explode({partners_expr}) AS partner").selectExpr(
        "* EXCEPT (partner)",
        "struct(cell, least(tile, partner) AS low, greatest(tile, partner) AS high) AS meeting",
    )


def all_meetings(tiled_df: DataFrame) -> DataFrame:
    """Replicate each row for every tile pair it must be compared in, keyed by ``meeting``."""
    return _explode_tile_pairs(
        tiled_df, "sequence(0, IF(guest, own_tiles, all_tiles) - 1)"
    )


def pair_adjacent_tiles(tiled_df: DataFrame) -> DataFrame:
    """Replicate each row to pair its tile with the previous and next, keyed by ``meeting``."""
    neighbours_expr = "array(pmod(tile - 1, all_tiles), pmod(tile + 1, all_tiles))"
    return _explode_tile_pairs(tiled_df, f"array_distinct({neighbours_expr})")
