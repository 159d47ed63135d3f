"""Validate the path-doubling graph operators against edge-by-edge reference traversals."""

from random import Random

import pytest

from loadbay.operators import graph
from loadbay.operators.graph import resolve_hierarchy, shortest_paths
from tests.support import to_sorted_tuples, rows_of


def traverse_to_root(parents, node):
    path = [node]
    while path[-1] in parents:
        parent = parents[path[-1]]
        if parent is None:
            return node, "ok", path[-1], len(path) - 1
        if parent in path:
            return node, "cycle", None, None
        path.append(parent)
    return node, "missing", None, None


def bfs_path_lengths(edges, start_nodes):
    distances, frontier, hops = (
        {},
        {edge for edge in edges if edge[0] in start_nodes},
        1,
    )
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            (a, d) for a, b in frontier for c, d in edges if b == c
        } - distances.keys()
        hops += 1
    return to_sorted_tuples((*pair, length) for pair, length in distances.items())


def test_resolve_hierarchy_handles_chains_cycles_and_missing_parents(frame):
    rng = Random(1)
    parents = {node: rng.choice([None, 999, node, *range(80)]) for node in range(80)}
    parents |= {100: None, 200: 998, 300: 363}
    parents |= {
        n: n - 1 for start in (100, 200, 300) for n in range(start + 1, start + 70)
    }
    hierarchy = resolve_hierarchy(frame("node int, parent int", parents.items()))
    assert rows_of(hierarchy) == to_sorted_tuples(
        traverse_to_root(parents, node) for node in parents
    )


def test_long_chain_resolves_in_logarithmic_steps(frame, monkeypatch):
    steps, checkpoint = [], graph.checkpoint
    monkeypatch.setattr(
        graph, "checkpoint", lambda df: steps.append(df) or checkpoint(df)
    )
    edges = [(0, None), *((node, node - 1) for node in range(1, 1000))]
    assert rows_of(resolve_hierarchy(frame("node int, parent int", edges)))[-1] == (
        999,
        "ok",
        0,
        999,
    )
    assert len(steps) == 11


@pytest.mark.parametrize("starts", [None, [0, 3, 100, 117, 555]])
def test_shortest_paths_match_bfs_with_cycles_and_shortcuts(frame, starts):
    rng = Random(2)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(45)] * 2
    edges += [(100 + n, 100 + (n + 1) % 37) for n in range(37)] + [(105, 120), (7, 7)]
    start_nodes_df = starts and frame("source int", zip(starts))
    paths = shortest_paths(frame("source int, target int", edges), start_nodes_df)
    assert rows_of(paths) == bfs_path_lengths(edges, starts or range(200))
