import random
from itertools import pairwise

import numpy as np
import pyarrow as pa

from takthouse.llm.components import UnionFind, find_component_roots
from takthouse.llm.meetings import compare_tile_pairs
from tests.comparison import values
from tests.llm.corpora import min_connected_ids


def make_graph_with_components() -> tuple[list[tuple[int, int]], list[int]]:
    """Return the edges of a test graph and the minimum node ID in each node's connected component.

    The graph has a shuffled chain, a star centred on its largest node ID, and sparse random edges.
    """
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *((299, node) for node in range(150, 300)),
    ]
    edges += [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)
    ] * 2
    adjacency = np.zeros((500, 500), bool)
    adjacency[tuple(np.array(edges).T)] = True
    return edges, min_connected_ids(list(range(500)), adjacency | adjacency.T)


def test_component_root_is_minimum_node_id(spark):
    edges, roots = make_graph_with_components()
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert values(roots_df, "node", "root") == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]


def test_union_find_matches_reference_when_edges_are_batched():
    edges, roots = make_graph_with_components()
    union_find = UnionFind(np.arange(500))
    for batch in np.array_split(np.array(edges), 7):
        union_find.link(*batch.T)
    assert union_find.roots().tolist() == roots


def test_skewed_key_pairs_are_compared_once_in_small_tiles(spark, tiny_batches):
    rows = [
        (node % 4 if node < 20 else 9, node, node % 3 != 0, node % 3 != 1)
        for node in range(200)
    ]

    def list_pairs(batch, bounds):
        for group in (
            batch[start:end].to_pylist() for start, end in zip(bounds, bounds[1:])
        ):
            pairs = [
                (a["node"], b["node"], len(group))
                for a in group
                for b in group
                if a["host"] and b["guest"]
            ]
            yield pa.record_batch(
                list(np.array(pairs, np.int64).reshape(-1, 3).T),
                names=["host", "guest", "rows"],
            )

    input_df = spark.createDataFrame(
        rows, "key long, node long, host boolean, guest boolean"
    )
    pairs_df = compare_tile_pairs(
        input_df,
        list_pairs,
        "host long, guest long, rows long",
        hosts_per_tile=10,
        guests_per_tile=15,
    )
    assert values(pairs_df, "host", "guest") == [
        (a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[2] and b[3]
    ]
    assert max(values(pairs_df, "rows")) <= 50
