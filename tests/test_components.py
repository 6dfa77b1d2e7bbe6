import random

import numpy as np

from pairmargin.frames import create_local_df
from pairmargin.operators.components import connected_components, union_find


def compute_components(spark, edges):
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    return dict(connected_components(edges_df.repartition(5)).collect())


def test_union_find_returns_smallest_node_in_component():
    roots = union_find(7, np.array([6, 5, 4, 1]), np.array([5, 4, 2, 3]))
    assert roots.tolist() == [0, 1, 2, 1, 2, 2, 2]


def test_merges_chain_and_star_components_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(-300, 300), 600)
    edges = [*zip(chain, chain[1:]), *((9999, leaf) for leaf in range(1000, 1500))]
    expected = dict.fromkeys(chain, -300) | dict.fromkeys(
        [9999, *range(1000, 1500)], 1000
    )
    assert compute_components(session, edges) == expected


def test_ignores_self_loops_null_endpoints_and_duplicate_edges(spark):
    assert compute_components(spark, [(1, 1), (2, None), (4, 3), (3, 4)]) == {
        3: 3,
        4: 3,
    }
    assert compute_components(spark, []) == {}
