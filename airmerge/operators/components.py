"""Connected-component labelling of grid cells."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airmerge.operators.execution import materialize

TILE_CELLS = 256

# A cell's ID is row * _ROW_STRIDE + column + _ROW_STRIDE / 2, which sorts in row-major order.
_ROW_STRIDE = 1 << 32
_FORWARD_NEIGHBOURS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def least_linked(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, given undirected ``src``-``dst`` edges."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        edge_roots = np.stack([root[src], root[dst]])
        np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_components(table):
    """Add ``_root``, the smallest label reachable through adjacent cells and shared labels."""
    table = table.sort_by("_cell")
    cells = table["_cell"].to_numpy()
    labels, node_ids = np.unique(table["_label"].to_numpy(), return_inverse=True)
    neighbour_ids = cells[:, None] + _FORWARD_NEIGHBOURS
    positions = np.searchsorted(cells, neighbour_ids).clip(max=len(cells) - 1)
    is_adjacent = cells[positions] == neighbour_ids
    root = least_linked(
        len(labels),
        node_ids[is_adjacent.nonzero()[0]],
        node_ids[positions[is_adjacent]],
    )
    return table.append_column("_root", pa.array(labels[root[node_ids]]))


def _label_components_by_group(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    schema = f"{cells.schema.toDDL()}, _root BIGINT"
    return cells.groupBy(*keys).applyInArrow(_label_components, schema)


def grid_clusters(
    cells: DataFrame,
    layer_keys: Sequence[str],
    row: str,
    column: str,
    tile_size: int = TILE_CELLS,
) -> DataFrame:
    """Add ``root_<row>`` and ``root_<column>``, the lowest-ID cell in each connected component.

    Cells must be unique, and are 8-connected within a layer. Components are labelled per tile, then
    merged using only the cells on tile boundaries. This takes two passes regardless of component
    size. Each task holds one tile or one layer's boundary cells, which are at most
    ``4 / tile_size`` of a grid whose size is independent of the data volume.
    """
    cell_id = f"bigint({row}) * {_ROW_STRIDE} + {column} + {_ROW_STRIDE // 2}"
    tiled = cells.selectExpr(
        "*",
        f"{cell_id} AS _cell",
        f"{cell_id} AS _label",
        f"floor({row} / {tile_size}) * {_ROW_STRIDE} + floor({column} / {tile_size}) AS _tile",
    )
    local_labels = materialize(
        _label_components_by_group(tiled, [*layer_keys, "_tile"]).selectExpr(
            "* EXCEPT (_tile, _label, _root)", "_root AS _label"
        )
    )
    boundary_cells = local_labels.filter(
        f"pmod({row} + 1, {tile_size}) < 2 OR pmod({column} + 1, {tile_size}) < 2"
    )
    merged_labels = _label_components_by_group(
        boundary_cells.select(*layer_keys, "_cell", "_label"), layer_keys
    )
    root = "coalesce(_root, _label)"
    return local_labels.join(
        merged_labels.drop("_cell").distinct(), [*layer_keys, "_label"], "left"
    ).selectExpr(
        *cells.columns,
        f"({root} - pmod({root}, {_ROW_STRIDE})) DIV {_ROW_STRIDE} AS root_{row}",
        f"pmod({root}, {_ROW_STRIDE}) - {_ROW_STRIDE // 2} AS root_{column}",
    )
