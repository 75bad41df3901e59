"""Compare graph and grid operators with sequential references, using tiles small enough that most paths span several."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from daytrail.functions.geo import GeohashGrid
from daytrail.operators.components import connected_components
from daytrail.operators.grid import greedy_independent_set, label_areas
from tests.builders import create_df, values

GRID = GeohashGrid(2)


def are_adjacent(a: int, b: int) -> bool:
    (row_a, column_a), (row_b, column_b) = divmod(a, GRID.width), divmod(b, GRID.width)
    return abs(row_a - row_b) <= 1 and (column_a - column_b) % GRID.width in (
        0,
        1,
        GRID.width - 1,
    )


def reference_components(edges) -> set[frozenset]:
    components: list[set] = []
    for edge in map(set, edges):
        connected = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*connected)
        ]
    return set(map(frozenset, components))


def groups_by_label(labelled_members) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in labelled_members:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def test_connected_components_handles_long_path_star_duplicate_edge_and_self_loop(
    spark,
):
    edges = [
        *pairwise(range(150)),
        *((1000, leaf) for leaf in range(1001, 1050)),
        (2000, 2001),
        (2001, 2000),
    ]
    components_df = connected_components(
        create_df(spark, [*edges, (3000, 3000)], "a bigint, b bigint")
    )
    assert groups_by_label(
        values(components_df, "node", "component")
    ) == reference_components(edges)


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_df(spark, [], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("tile_side", [4, 32])
def test_areas_wrap_at_antimeridian_but_not_at_poles(spark, tile_side):
    random_cells = random.Random(6).sample(range(GRID.width * GRID.height), 330)
    ring_cells = [
        5 * GRID.width + column for column in range(GRID.width) if column != 10
    ]
    polar_cells = [3, (GRID.height - 1) * GRID.width + 3]
    cells = [(1, cell) for cell in random_cells] + [
        (2, cell) for cell in ring_cells + polar_cells
    ]

    labelled_cells = values(
        label_areas(
            create_df(spark, cells, "owner int, cell bigint"), GRID, "owner", tile_side
        )
    )
    expected = reference_components(
        (a, b)
        for a in cells
        for b in cells
        if a[0] == b[0] and are_adjacent(a[1], b[1])
    )
    assert len(labelled_cells) == len(cells)
    assert (
        groups_by_label(
            ((owner, cell), (owner, area)) for owner, cell, area in labelled_cells
        )
        == expected
    )


@pytest.mark.parametrize(
    "cells",
    [
        random.Random(7).sample(range(GRID.width * GRID.height), 600),
        [7 * GRID.width + (20 + step) % GRID.width for step in range(GRID.width - 1)],
        [],
    ],
    ids=["crowd", "chain_around_the_globe", "nothing"],
)
def test_greedy_independent_set_matches_sequential_reference(spark, cells):
    expected = []
    for cell in cells:
        if not any(are_adjacent(cell, selected_cell) for selected_cell in expected):
            expected.append(cell)

    selected_df = greedy_independent_set(
        create_df(spark, enumerate(cells), "turn int, cell bigint"),
        GRID,
        ["turn"],
        tile_side=4,
    )
    assert [cell for _, cell in values(selected_df, "turn", "cell")] == expected
