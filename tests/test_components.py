import random
from collections import defaultdict

from ledgerloom.operators import components
from ledgerloom.operators.components import connected_components, star_edges
from tests.builders import make_dataframe
from tests.comparison import to_tuples


def compute_components(spark, edges) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in to_tuples(
        connected_components(make_dataframe(spark, "a long, b long", edges)),
        "node",
        "component",
    ):
        members[label].add(node)
    return set(map(frozenset, members.values()))


def reference_components(edges) -> set[frozenset]:
    groups: set[frozenset] = set()
    for edge in edges:
        overlapping = {group for group in groups if group & set(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups


def test_random_graph_with_self_loops_and_duplicate_edges(spark, no_broadcast):
    rng = random.Random(3)
    edges = [
        (rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(55)
    ] * 2 + [(500, 500)]
    assert compute_components(spark, edges) == reference_components(edges)


def test_long_chain_and_large_star_converge_in_few_iterations(spark, monkeypatch):
    calls = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args: calls.append(1) or original_contract(*args),
    )
    chain = [(node, node + 1) for node in range(600)]
    star = [(-1, -leaf) for leaf in range(2, 2_000)]
    assert compute_components(spark, chain + star) == {
        frozenset(range(601)),
        frozenset(range(-1_999, 0)),
    }
    assert len(calls) < 25


def test_no_edges(spark):
    assert compute_components(spark, []) == set()


def test_star_edges_link_other_group_members_to_min_node(spark):
    members_df = make_dataframe(
        spark,
        "node long, shared string",
        [(3, "x"), (1, "x"), (2, "x"), (9, "y"), (7, None), (8, None)],
    )
    assert sorted(to_tuples(star_edges(members_df, "node", ["shared"]))) == [
        (2, 1),
        (3, 1),
    ]
