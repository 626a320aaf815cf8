"""Tests for connected components and groups of devices that overheat together at large sites."""

import itertools
import random

from emberline.operators.components import connected_components
from emberline.plans.alerts import CO_OVERHEAT_GROUPS_SQL, co_overheat_groups
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.fleet import time_at, write_tables


def test_long_chain_resolves_to_single_root(spark):
    edges = spark.range(1, 40).selectExpr(
        "id AS left", "if(id = 30, id, id - 1) AS right"
    )
    assert collect_rows(connected_components(edges)) == [
        (node, node // 30 * 30) for node in range(1, 40) if node != 30
    ]


def test_component_root_is_min_node_for_shuffled_chains_and_star(spark):
    nodes = random.Random(1).sample(range(600), 600)
    chain_a = nodes[:200]
    chain_b = nodes[200:400]
    star = sorted(nodes[400:])
    edges = [
        *itertools.pairwise(chain_a),
        *itertools.pairwise(chain_b),
        *((star[-1], node) for node in star),
    ]
    expected = sorted(
        (node, min(group))
        for group in (chain_a, chain_b, star)
        for node in group
        if node != min(group)
    )
    assert (
        collect_rows(
            connected_components(
                spark.createDataFrame(edges * 2, "left long, right long")
            )
        )
        == expected
    )


def test_co_overheat_groups_match_sql_for_chains_cliques_and_near_misses_at_large_site(
    spark, tmp_path
):
    rng = random.Random(5)
    overheat_minutes = [range(5 * i, 5 * i + 10) for i in range(70)]
    overheat_minutes += [range(1000, 1005)] * 90
    overheat_minutes += [[1000]] * 1000
    overheat_minutes += [range(1001, 1006), range(2000, 2004), range(2000, 2004)]
    overheat_minutes += [rng.sample(range(3000, 3030), 7) for _ in range(60)]
    rng.shuffle(overheat_minutes)
    data_dir = write_tables(
        tmp_path,
        silver_readings=[
            {
                "device_id": f"d{device_index}",
                "event_time": time_at(minute),
                "temperature": 90.0,
            }
            for device_index, minutes in enumerate(overheat_minutes)
            for minute in minutes
        ],
        device_roster=[
            {
                "device_id": f"d{device_index}",
                "site": "annex" if device_index % 40 == 0 else "plant",
            }
            for device_index in range(len(overheat_minutes))
        ],
    )
    expected = run_sql(data_dir, CO_OVERHEAT_GROUPS_SQL)
    assert max(expected["group_size"].to_pylist()) > 64
    assert_same_rows(co_overheat_groups(spark, data_dir), expected)
