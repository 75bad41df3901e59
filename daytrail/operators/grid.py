"""Geohash grid operators where a cell's result depends on paths of adjacent cells.

Traversing a path hop by hop would take one Spark job per hop. Instead, the grid is partitioned into square
tiles. Each task receives one tile's cells, whose count is bounded by the tile area, plus a one-cell halo, and
traverses all paths locally. Only paths that cross tile boundaries need further iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.functions.geo import NEIGHBOUR_OFFSETS, GeohashGrid
from daytrail.operators.columns import union_all
from daytrail.operators.components import connected_components, relabel
from daytrail.session import materialize

# Tile side length in cells, which limits a task to about 260,000 cells.
TILE_SIDE = 512

_OPEN = "open"
_CLAIMED = "claimed"
_BLOCKED = "blocked"

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_areas(
    cells: DataFrame, grid: GeohashGrid, group_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Label the connected areas among each group's distinct cells. Cells are adjacent if they share an edge or corner.

    The result has ``group_col``, ``cell`` and ``area``, which is a representative cell of the area.
    """
    width = grid.width

    def label_tile(tile: pa.Table) -> pa.Table:
        return tile.append_column(
            "area", pa.array(_flood_fill(tile["cell"].to_pylist(), width), pa.int64())
        )

    tiled = _with_tiles(
        cells.select(group_col, "cell"), grid, tile_side, tile_side // 3
    )
    schema = tiled.withColumn("area", F.col("cell")).schema.toNullable()
    local_labels = materialize(
        tiled.groupBy(group_col, "tile").applyInArrow(label_tile, schema)
    )
    local_labels = local_labels.select(
        group_col, "cell", "at_home", F.struct(group_col, "area").alias("patch")
    )

    # A cell labelled in both its own tile and a neighbouring tile's halo connects the two local components.
    core_cells = local_labels.filter("at_home")
    halo_cells = local_labels.filter("not at_home")
    edges = core_cells.select(group_col, "cell", F.col("patch").alias("a")).join(
        halo_cells.select(group_col, "cell", F.col("patch").alias("b")),
        [group_col, "cell"],
    )
    return relabel(core_cells, "patch", connected_components(edges)).select(
        group_col, "cell", "patch.area"
    )


def greedy_independent_set(
    cells: DataFrame,
    grid: GeohashGrid,
    order_by: Sequence[str],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Greedily select cells in ``order_by`` order, skipping any that are adjacent to an already selected cell.

    ``cells`` must have one row per ``cell``, and ``order_by`` must have no ties. Each tile resolves every cell
    that does not depend on an unresolved cell outside it. Tile boundaries shift between iterations so that
    paths along a boundary soon fall inside a tile, and tiles grow once all unresolved cells would fit in one.
    """
    width = grid.width

    def resolve_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(column, "ascending") for column in order_by])
        states = _resolve_cell_states(
            tile["cell"].to_pylist(), tile["at_home"].to_pylist(), width
        )
        return tile.append_column("state", pa.array(states)).filter(tile["at_home"])

    selected_dfs, side = [], tile_side
    for iteration in count():
        tiled = _with_tiles(cells, grid, side, side * (1 + iteration % 2) // 3)
        states_df = tiled.groupBy("tile").applyInArrow(
            resolve_tile, tiled.schema.toNullable().add("state", "string")
        )
        states_df = materialize(
            states_df.filter(F.col("state") != _BLOCKED).drop("tile", "at_home")
        )
        selected_dfs.append(states_df.filter(F.col("state") == _CLAIMED).drop("state"))
        unresolved = states_df.filter(F.col("state") == _OPEN).drop("state")
        unresolved_count = unresolved.count()
        if unresolved_count == 0:
            break
        if unresolved_count <= tile_side**2:
            side = min(side * 4, grid.width)
        blocked_cells = selected_dfs[-1].select(
            F.explode(grid.steps(F.col("cell"))).alias("cell")
        )
        cells = unresolved.join(blocked_cells, "cell", "left_anti")
    return union_all(selected_dfs)


def _with_tiles(
    cells: DataFrame, grid: GeohashGrid, side: int, shift: int
) -> DataFrame:
    """Replicate each cell to its own ``tile`` (flagged ``at_home``) and to any other tile that contains a neighbour."""

    def get_tile_id(cell: Column) -> Column:
        tile_row = F.floor((grid.row(cell) + shift) % grid.height / side)
        tile_column = F.floor((grid.column(cell) + shift) % grid.width / side)
        return tile_row * grid.width + tile_column

    neighbourhood = grid.steps(F.col("cell"), ((0, 0), *NEIGHBOUR_OFFSETS))
    tiles = F.array_distinct(F.array_compact(F.transform(neighbourhood, get_tile_id)))
    return cells.withColumn("tile", F.explode(tiles)).withColumn(
        "at_home", F.col("tile") == get_tile_id(F.col("cell"))
    )


def _neighbours(cell: int, width: int) -> Iterator[int]:
    """Yield the ids of adjacent cells. Ids beyond a pole match no cell, so they need no special handling."""
    row, column = divmod(cell, width)
    return (
        (row + north) * width + (column + east) % width
        for north, east in NEIGHBOUR_OFFSETS
    )


def _flood_fill(cells: list[int], width: int) -> list[int]:
    """Return the smallest cell id in each cell's connected component."""
    unvisited, labels = set(cells), {}
    for seed in sorted(cells):
        frontier = [seed] if seed in unvisited else []
        unvisited.discard(seed)
        while frontier:
            cell = frontier.pop()
            labels[cell] = seed
            discovered = unvisited.intersection(_neighbours(cell, width))
            unvisited -= discovered
            frontier.extend(discovered)
    return [labels[cell] for cell in cells]


def _resolve_cell_states(
    cells: list[int], core_mask: list[bool], width: int
) -> list[str]:
    """Return the state of each cell, given in priority order. Halo cells cannot be selected by this tile."""
    states = {}
    for cell, is_core in zip(cells, core_mask, strict=True):
        neighbour_states = {
            states.get(neighbour) for neighbour in _neighbours(cell, width)
        }
        if _CLAIMED in neighbour_states:
            states[cell] = _BLOCKED
        else:
            states[cell] = (
                _CLAIMED if is_core and _OPEN not in neighbour_states else _OPEN
            )
    return list(states.values())
