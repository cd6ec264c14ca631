"""Test graph algorithms against brute-force reference implementations."""

import itertools
import random

import numpy as np
import pytest

from clubstats.operators import graphs, networks
from clubstats.plans.networks import partner_influence, training_groups
from tests.samples import (
    to_multiset,
    make_feed_entry,
    make_df,
    make_activity_page,
    write_inputs,
)


def compute_shortest_distances(source, edges):
    distances, frontier = {source: 0}, {source}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {
            node for edge in edges if frontier & set(edge) for node in edge
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_tiled_pairs_are_complete_and_unique(spark):
    members = [("big", item) for item in range(40)] + [
        ("two", 1),
        ("two", 2),
        ("one", 1),
    ]
    pairs_df = graphs.generate_pairs(
        make_df(spark, "g string, item int", members), ["g"], "item", tile_size=7
    )
    assert to_multiset(pairs_df) == to_multiset(
        [
            ("two", 1, 2),
            *(("big", *pair) for pair in itertools.combinations(range(40), 2)),
        ]
    )


def test_connected_components_for_long_chain_star_and_isolated_node(spark):
    chain = [str(node) for node in random.Random(2).sample(range(1000, 2000), 300)]
    edges = [
        *itertools.pairwise(chain),
        *(("hub", f"spoke {n}") for n in range(50)),
        ("lone", "lone"),
    ]
    actual = dict(
        graphs.connected_components(
            make_df(spark, "a string, b string", edges)
        ).collect()
    )
    expected = {node: min(chain) for node in chain} | dict.fromkeys(
        compute_shortest_distances("hub", edges), "hub"
    )
    assert actual == expected | {"lone": "lone"}


@pytest.mark.parametrize("hops_per_pass", [1, 2, 5])
def test_shortest_path_lengths_match_bfs(spark, hops_per_pass):
    edges = [*itertools.pairwise(range(8)), (7, 0), (1, 5), (20, 21)]
    distances_df = graphs.shortest_path_lengths(
        make_df(spark, "a int, b int", edges),
        make_df(spark, "node int", [(0,), (20,)]),
        hops_per_pass,
    )
    assert to_multiset(distances_df) == to_multiset(
        (
            compute_shortest_distances(0, edges) | compute_shortest_distances(20, edges)
        ).items()
    )


def test_training_groups_for_long_chain_star_and_cycle(run):
    chain = range(100, 131)
    spokes = range(201, 241)
    cycle = range(300, 310)
    edges = [
        *itertools.pairwise(chain),
        *((250, spoke) for spoke in spokes),
        *itertools.pairwise([*cycle, 300]),
    ]
    group_activities = [*edges, *edges, (130, 300)]
    activity_athletes = [
        (f"{index}{athlete}", athlete)
        for index, participants in enumerate(group_activities, 1)
        for athlete in participants
    ]
    pages = [
        make_activity_page(int(activity), activity, athlete_href=f"/athletes/{athlete}")
        for activity, athlete in activity_athletes
    ]
    feed = [
        make_feed_entry(index, f"{index}{a}", f"{index}{b}")
        for index, (a, b) in enumerate(group_activities, 1)
    ]
    assert to_multiset(
        run(training_groups, raw_feed=feed, raw_activity=pages)
    ) == to_multiset(
        [
            *(
                (
                    str(athlete),
                    "100",
                    31,
                    1 if athlete in (100, 130) else 2,
                    athlete - 100,
                )
                for athlete in chain
            ),
            *(
                (str(athlete), "201", 41, 1, 0 if athlete == 201 else 2)
                for athlete in spokes
            ),
            ("250", "201", 41, 40, 1),
            *(
                (str(athlete), "300", 10, 2, min(athlete - 300, 310 - athlete))
                for athlete in cycle
            ),
        ]
    )


def test_page_rank_matches_exact_solution(spark):
    # A star and a chain are bipartite, the slowest case to converge.
    edges = (
        [(0, spoke, spoke) for spoke in range(1, 20)]
        + [(n, n + 1, 1) for n in range(19, 35)]
        + [(36, 37, 5)]
    )
    weights = np.zeros((38, 38))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    exact_ranks = np.linalg.solve(
        np.eye(38) - 0.85 * weights / weights.sum(axis=0), np.full(38, 0.15 / 38)
    )

    rank_rows = sorted(
        graphs.page_rank(make_df(spark, "a int, b int, weight long", edges)).collect()
    )
    assert [row.weight for row in rank_rows] == weights.sum(axis=0).tolist()
    assert [row.rank for row in rank_rows] == pytest.approx(
        exact_ranks, rel=1e-9, abs=0
    )


def test_training_partners_deduplicates_group_activities(spark):
    feed = [
        make_feed_entry(1, "1", "2", "3", "4", "1"),
        make_feed_entry(1, "1", "2", captured_at="2023-07-17 08:00"),
        make_feed_entry(1, "2", "1", club_id="2"),
        make_feed_entry(2, hrefs=None),
    ]
    # Activities 1 and 3 belong to the same athlete, and activity 4 has no page.
    pages = [
        make_activity_page(1, "1"),
        make_activity_page(2, "2", athlete_href="/athletes/10"),
        make_activity_page(3, "3"),
        make_activity_page(4, "2", athlete_href="/"),
    ]
    pairs_df = networks.find_training_partners(
        make_df(spark, "raw_feed", feed), make_df(spark, "raw_activity", pages)
    )
    assert to_multiset(pairs_df) == to_multiset([("10", "7", 2, 2)])


def test_shared_partner_has_highest_influence(spark, tmp_path):
    pages = [
        make_activity_page(index, str(index), athlete_href=f"/athletes/{index}")
        for index in range(4)
    ]
    feed = [
        make_feed_entry(1, "0", "1"),
        make_feed_entry(2, "0", "2"),
        make_feed_entry(3, "3"),
        make_feed_entry(4, hrefs=[None, None]),
    ]
    influence_df = partner_influence(
        spark, write_inputs(tmp_path, raw_feed=feed, raw_activity=pages)
    )
    expected = {"0": 18 / 37, "1": 19 / 74, "2": 19 / 74}
    assert dict(
        influence_df.select("athlete_id", "influence").collect()
    ) == pytest.approx(expected)
