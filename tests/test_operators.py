"""Compare distributed operators with brute-force results, lowering thresholds to cover every code path."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, groupby, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.functions.geo import geo_point
from quayside.operators.centrality import cooccurrence_pagerank
from quayside.operators.components import connected_components
from quayside.operators.cooccurrence import Cooccurrence
from quayside.operators.geometric_median import geometric_medians
from quayside.operators.nearest import with_nearest_site
from quayside.operators.running import running_totals
from quayside.operators.spells import compute_state_intervals
from quayside.session import clone_session, create_small_df
from tests.support import assert_rows_equal, collect_rows


def test_running_totals_continue_across_partitions(spark):
    uncoalesced_spark = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    amounts = [None if n % 50 == 0 else n * n % 17 for n in range(400)]
    df = create_small_df(uncoalesced_spark, enumerate(amounts), "n int, amount int")
    result_df, totals = running_totals(
        df, [F.col("n")], {"place": F.lit(1), "so_far": F.col("amount")}
    )
    expected_sums = list(accumulate(amount or 0 for amount in amounts))
    assert_rows_equal(result_df, zip(range(400), amounts, range(1, 401), expected_sums))
    assert totals == {"place": 400, "so_far": expected_sums[-1]}


def test_state_intervals_continue_across_months(spark):
    rng, observations, expected = Random(5), [], []
    for key, repeat_probability in (("restless", 0.3), ("settled", 0.97)):
        history, state = [], None
        for day in sorted(rng.sample(range(700), 150)):
            state = (
                state
                if rng.random() < repeat_probability
                else rng.choice(["a", "b", None])
            )
            history.append((key, datetime(2018, 1, 1) + timedelta(days=day), state))
        intervals = [
            list(interval)
            for _, interval in groupby(history, key=lambda observation: observation[2])
        ]
        ends = [interval[0][1] for interval in intervals[1:]] + [None]
        expected += [
            (*interval[0], i, end, len(interval))
            for i, (interval, end) in enumerate(zip(intervals, ends), 1)
        ]
        observations += history
    df = create_small_df(spark, observations, "key string, at timestamp, state string")
    assert_rows_equal(compute_state_intervals(df, "key", "at", ["state"]), expected)


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1100)),
        (2000, 2001),
        (2001, 2002),
    ]
    edges += [(2002, 2000), (2001, 2000), (3000, 3000)]
    expected = [
        (node, node // 1000 * 1000)
        for node in {*chain, *range(1000, 1100), 1500, 2000, 2001, 2002}
    ]
    assert_rows_equal(
        connected_components(create_small_df(spark, edges, "a int, b int")), expected
    )


@pytest.fixture(scope="module")
def baskets() -> dict[str, list[str]]:
    rng = Random(2)
    products = [f"p{i}" for i in range(90)]
    sizes = [60, 50, 45, 40, 30, *rng.choices([1, 2, 3, 4, 9], k=110)]
    return {f"b{i}": rng.sample(products, size) for i, size in enumerate(sizes)} | {
        "lone": ["unpaired"]
    }


def make_cooccurrence(spark, baskets, **thresholds) -> Cooccurrence:
    members = [
        (basket, product)
        for basket, products in baskets.items()
        for product in products
    ]
    members += [*members[:20], (None, "p1"), ("b1", None)]
    return Cooccurrence(
        create_small_df(spark, members, "basket string, product string"), **thresholds
    )


@pytest.mark.parametrize(
    ("block_items", "min_shared"), [(1000, 3), (45, 2), (20, 1), (4, 3), (1, 5)]
)
def test_pair_and_neighbour_counts_are_exact_for_any_block_size(
    spark, baskets, block_items, min_shared
):
    pair_counts = Counter(
        pair for products in baskets.values() for pair in permutations(products, 2)
    )
    cooccurrence = make_cooccurrence(spark, baskets, block_items=block_items)
    assert_rows_equal(
        cooccurrence.pairs(min_shared),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_shared],
    )
    assert_rows_equal(
        cooccurrence.neighbour_counts(),
        Counter(item for item, _ in pair_counts).items(),
    )


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    large_df = spark.range(300_000).selectExpr("id DIV 3000 AS basket", "id AS product")
    small_df = create_small_df(
        spark,
        [(-1, 0), (-1, 1), (-2, 0), (-2, 1), (-2, 3000)],
        "basket long, product long",
    )
    cooccurrence = Cooccurrence(large_df.union(small_df))
    assert_rows_equal(cooccurrence.pairs(3), [(0, 1, 3), (1, 0, 3)])
    assert_rows_equal(
        cooccurrence.neighbour_counts().groupBy("neighbours").count(),
        [(2999, 299_997), (3000, 2), (3001, 1)],
    )


def test_cooccurrence_pagerank_matches_edge_list_pagerank(spark, baskets, monkeypatch):
    monkeypatch.setattr("quayside.operators.centrality.LINKS_PER_LANE", 5)
    edges = [
        pair for products in baskets.values() for pair in permutations(products, 2)
    ]
    out_degree = Counter(item for item, _ in edges)
    scores = dict.fromkeys(out_degree, 1 / len(out_degree))
    for _ in range(7):
        contributions = defaultdict(float)
        for item, neighbour in edges:
            contributions[neighbour] += scores[item] / out_degree[item]
        scores = {
            item: 0.15 / len(out_degree) + 0.85 * contributions[item]
            for item in out_degree
        }
    assert_rows_equal(
        cooccurrence_pagerank(make_cooccurrence(spark, baskets).members, steps=7),
        scores.items(),
    )


def test_tiled_search_finds_nearest_site(spark):
    rng = Random(4)

    def random_coordinates():
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    def distance_km(origin, destination):
        def to_unit_vector(lat, lng):
            lat, lng = math.radians(lat), math.radians(lng)
            return (
                math.cos(lat) * math.cos(lng),
                math.cos(lat) * math.sin(lng),
                math.sin(lat),
            )

        return float(
            f"{2 * 6371 * math.asin(math.dist(to_unit_vector(*origin), to_unit_vector(*destination)) / 2):.3f}"
        )

    sites = [("many", f"s{i}", *random_coordinates()) for i in range(400)] + [
        ("many", "wild", -999.0, 500.0)
    ]
    sites += [
        ("tie", "b", 0.0, 1.0),
        ("tie", "c", 0.0, 1.0),
        ("tie", "a", 0.0, -1.0000001),
    ]
    origins = [("many", *random_coordinates()) for _ in range(200)] + [
        ("many", 81.0, 140.0),
        ("tie", 0.0, 0.0),
        ("none", 0.0, 0.0),
    ]
    expected = [
        (
            key,
            lat,
            *min(
                (
                    (distance_km((lat, lng), site[2:]), site[1])
                    for site in sites
                    if site[0] == key
                ),
                default=(None, None),
            ),
        )
        for key, lat, lng in origins
    ]

    def create_geo_df(records, schema_prefix):
        df = create_small_df(
            spark, records, f"{schema_prefix}, latitude double, longitude double"
        )
        return df.withColumn("position", geo_point())

    nearest_df = with_nearest_site(
        create_geo_df(origins, "key string"),
        create_geo_df(sites, "key string, site string"),
        "key",
        min_tile_sites=1,
    )
    assert_rows_equal(
        nearest_df.select("key", "latitude", "distance_km", "site"), expected
    )


def grid_search_min_mean_distance(points: np.ndarray) -> float:
    """Find the minimum mean distance by grid refinement. Slow, but convexity rules out suboptimal local minima."""
    best = points.mean()
    radius = np.abs(points - points.mean()).max()
    offsets = np.linspace(-1, 1, 21)
    for _ in range(60):
        grid = (best + radius * (offsets[:, None] + 1j * offsets)).ravel()
        best = grid[np.abs(grid[:, None] - points).mean(axis=1).argmin()]
        radius = radius * 0.6
    return np.abs(points - best).mean()


@pytest.mark.parametrize(
    "densities", [(8, 32, 256), (0.25, 256)], ids=["usual grid", "too coarse at first"]
)
def test_geometric_medians_are_within_one_percent(spark, densities):
    rng = np.random.default_rng(6)
    point_sets = {
        "single": [5 + 5j],
        "copies": [1 + 2j] * 4,
        "two": [0, 2],
        "on a point": [0, 0, 0, 1, 1j],
        "beside a heavy point": [0] * 4 + [10 + 1j, 10 - 1j, 11] * 2,
        "triangle": [0, 1, 1j],
        "tiny with an outlier": [*(1e-5 * rng.normal(size=(30, 2)) @ [1, 1j]), -999j],
        "hot": list(rng.standard_cauchy(size=(3000, 2)) @ [1, 1j]),
        **{
            f"small {n}": list(rng.normal(size=(n % 5 + 3, 2)) @ [1, 1j])
            for n in range(30)
        },
    }
    points = [
        (key, float(point.real), float(point.imag))
        for key, point_set in point_sets.items()
        for point in point_set
    ]
    medians = collect_rows(
        geometric_medians(
            create_small_df(spark, points, "key string, x double, y double"),
            "key",
            densities,
        )
    )
    assert sorted(median[0] for median in medians) == sorted(point_sets)
    for key, count, x, y, mean_distance in medians:
        point_set = np.array(point_sets[key], complex)
        assert count == len(point_set) and mean_distance == pytest.approx(
            np.abs(point_set - complex(x, y)).mean()
        )
        assert (
            mean_distance <= grid_search_min_mean_distance(point_set) * 1.01 + 1e-6
        ), key
