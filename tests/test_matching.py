"""Test connected components and edit-distance matching against brute-force reference implementations."""

import itertools
import random

from caskwork.operators import similarity
from caskwork.operators.components import build_edges_by_key, with_connected_component
from tests.support import plain
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(300, 500)),
        (600, 600),
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(150)]
    nodes_df = make_df(spark, [(node,) for node in range(1000)], "node int")
    result_df = with_connected_component(
        nodes_df, "node", make_df(spark, edges, "left int, right int"), "component"
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for node, component in plain.connected_components(
                range(1000), edges
            ).items()
        ],
    )


def test_shared_key_produces_one_edge_per_node_not_per_pair(spark):
    nodes_df = make_df(
        spark, [(node, "same") for node in range(500)], "node int, key string"
    )
    assert_same_rows(
        build_edges_by_key(nodes_df, "node", ["key"]),
        [(node, 0) for node in range(500)],
    )


def test_similar_pairs_match_brute_force_for_names_of_any_length(spark):
    rng = random.Random(2)
    names = set()
    for length in (0, 1, 3, 8, 34, 35, 36, 37, 38, 39, 90):
        base = "".join(rng.choices("ab𝒜é", k=length))
        for _ in range(12):
            name = base
            for _ in range(rng.randrange(4)):
                pos = rng.randint(0, len(name))
                name = (
                    name[:pos]
                    + rng.choice(["", "a", "𝒜"])
                    + name[pos + rng.randint(0, 1) :]
                )
            names.add((rng.choice("xxxy"), name))
    expected = {
        (a, b, distance)
        for (group_a, a), (group_b, b) in itertools.product(names, repeat=2)
        if group_a == group_b
        and abs(len(a) - len(b)) <= 2
        and (distance := plain.edit_distance(a, b)) <= 2
    }
    names_df = make_df(spark, names, "area string, name string")
    assert_same_rows(
        similarity.find_similar_pairs(names_df, names_df, "name", 2, within=["area"]),
        expected,
    )


def test_closest_name_matches_brute_force_across_vocabulary_pages(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PAGE_BYTES", 300)
    candidates = ["".join(letters) for letters in itertools.product("abc", repeat=4)]
    keys = ["", "abca", "cccccccc", "xbx"]
    vocabulary_df = make_df(
        spark, [(name, name) for name in candidates], "name string, key string"
    )
    result_df = similarity.with_closest_name(
        make_df(spark, [(key,) for key in keys], "key string"), "key", vocabulary_df
    )
    best_matches = {
        key: min((plain.edit_distance(key, name), name) for name in candidates)
        for key in keys
    }
    assert_same_rows(
        result_df,
        [(key, name, distance) for key, (distance, name) in best_matches.items()],
    )


def test_closest_name_is_null_for_empty_vocabulary(spark):
    vocabulary_df = make_df(spark, [], "name string, key string")
    result_df = similarity.with_closest_name(
        make_df(spark, [("a",)], "key string"), "key", vocabulary_df
    )
    assert_same_rows(result_df, [("a", None, None)])
