import random

import pytest

from flockhouse.insights.hierarchy import cg_oversight_chain
from flockhouse.insights.households import checkin_family_circles
from flockhouse.operators.graphs import connected_components, find_roots
from flockhouse.star.model import derive_star
from tests.support import make_checkin, group, make_membership, values


def reference_components(edges):
    components = {}
    for a, b in edges:
        if None not in (a, b) and a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def reference_roots(parents):
    for node in sorted(parents):
        ancestor, depth = node, 0
        while parents[ancestor] is not None and depth <= len(parents):
            ancestor, depth = parents[ancestor], depth + 1
        yield (
            node,
            parents[node],
            *((ancestor, depth) if parents[ancestor] is None else (None, None)),
        )


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(300)]
    hub_edges = [(2**62, node) for node in range(1000, 1200)]
    random_edges = [(-rng.randint(1, 400), -rng.randint(1, 400)) for _ in range(200)]
    edges = [
        *chain_edges,
        *hub_edges,
        *random_edges,
        (1, 0),
        (5000, 5000),
        (None, 6000),
    ]

    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )

    assert values(components_df, "node", "component", "size") == reference_components(
        edges
    )


def test_find_roots_handles_deep_chains_cycles_and_their_descendants(spark):
    rng = random.Random(4)
    parents = {0: None} | {node: node - 1 for node in range(1, 130)}
    parents |= {200: 200, 201: 202, 202: 201, 203: 201}
    parents |= {node: rng.choice([None, *range(300, 340)]) for node in range(300, 340)}

    roots_df = find_roots(
        spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
    )

    assert values(roots_df) == list(reference_roots(parents))


def test_parent_group_is_leaders_latest_membership_excluding_own_group(make_star):
    leaders = {1: None, 2: 20, 3: 30, 4: 40, 5: 50}
    star = make_star(
        groups=[group(key, leader_user_key=leader) for key, leader in leaders.items()],
        group_membership=[
            make_membership(20, 1),
            make_membership(20, 2, "2025-01-01"),
            make_membership(30, 2),
            make_membership(40, 5),
            make_membership(50, 4),
        ],
    )

    assert values(cg_oversight_chain(star)) == [
        (1, None, 1, 0, False),
        (2, 1, 1, 1, False),
        (3, 2, 1, 2, False),
        (4, 5, None, None, True),
        (5, 4, None, None, True),
    ]


def test_front_desk_helper_does_not_link_families_but_keeps_own_family(make_star):
    users_by_helper = {
        100: range(1, 14),
        200: [*range(21, 33), 21, 200, None],
        300: [100],
    }
    checkins = [
        make_checkin(user, checked_in_by_user_key=helper)
        for helper, users in users_by_helper.items()
        for user in users
    ]

    families_df = checkin_family_circles(make_star(checkin_attendance=checkins))

    large_family = [(user, 21, 13) for user in [*range(21, 33), 200]]
    assert values(families_df) == sorted([*large_family, (100, 100, 2), (300, 100, 2)])


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_family_circles_match_brute_force_reference(request, spark, dataset):
    star = derive_star(spark, request.getfixturevalue(dataset))
    users_by_helper = {}
    for helper, user in values(
        star.raw["raw_checkin_attendance"], "ca_checked_in_by_user_key", "ca_user_key"
    ):
        users_by_helper.setdefault(helper, set()).update({user} - {None, helper})
    edges = [
        (helper, user)
        for helper, users in users_by_helper.items()
        if len(users) <= 12
        for user in users
    ]

    assert values(checkin_family_circles(star)) == reference_components(edges)
