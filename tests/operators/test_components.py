import random
from itertools import combinations, pairwise

from docketry.operators.components import connected_components, build_one_edit_edges
from tests.support import models
from tests.support.results import collect_sorted_tuples


def test_connected_components_of_long_chain_star_and_random_edges(spark, as_if_large):
    rng = random.Random(11)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(999, leaf) for leaf in range(300, 600)]
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:20] + [(5000, 5000)]
    result = connected_components(
        spark.createDataFrame([*edges, (1, None)], "node long, other long")
    )
    assert collect_sorted_tuples(result) == sorted(
        (node, root) for node, root in models.components(edges).items() if node != root
    )


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(13)
    texts = {"".join(rng.choices("AB𠮷É", k=rng.randint(3, 8))) for _ in range(600)}
    edges = collect_sorted_tuples(
        build_one_edit_edges(
            spark.createDataFrame([(text,) for text in texts], "node string"),
            min_length=5,
        )
    )
    eligible_texts = [text for text in texts if len(text) >= 5]
    pairs = [
        pair for pair in combinations(eligible_texts, 2) if models.one_edit_apart(*pair)
    ]
    assert len(pairs) > 50
    assert models.components((a, b) for a, b in edges if a != b) == models.components(
        pairs
    )


def test_one_edit_edges_do_not_cross_groups(spark):
    nodes = spark.createDataFrame(
        [(1, "x", "ABCD"), (2, "x", "ABD"), (3, "y", "ABCE")], ["node", "g", "t"]
    )
    assert {
        (a, b)
        for a, b in collect_sorted_tuples(
            build_one_edit_edges(nodes, 3, "t", within=["g"])
        )
        if a != b
    } == {(1, 2)}
