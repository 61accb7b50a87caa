"""Compare distributed algorithms with brute force on inputs that hit their large-scale paths."""

import math
import statistics
from collections import defaultdict
from random import Random

import pytest

from skytally import schemas
from skytally.operators.clipping import MAX_VALUES_IN_MEMORY, compute_clipped_profile
from skytally.operators.components import connected_components
from skytally.operators.nearest import DENSE_CELL_THRESHOLD, find_nearest_sites
from skytally.schemas import INT, LONG, NUMBER, build_schema
from tests.builders import day, make_df
from tests.compare import collect_rows

SITE_SCHEMA = build_schema(site=INT, latitude=NUMBER, longitude=NUMBER)


def distance_km(point_a, point_b):
    def to_unit_vector(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
    )


@pytest.mark.parametrize("crowded_cell", [DENSE_CELL_THRESHOLD, 25])
@pytest.mark.parametrize(("count", "beyond_km"), [(1, None), (5, 1.0)])
def test_nearest_sites_match_brute_force(spark, count, beyond_km, crowded_cell):
    rng = Random(1)

    def sample_points(latitude, longitude, max_offset, size):
        for _ in range(size):
            lon = longitude + rng.uniform(-max_offset, max_offset)
            yield latitude + rng.uniform(-max_offset, max_offset), (
                lon + 180
            ) % 360 - 180

    positions = [
        *sample_points(-17, 180, 3, 60),
        *sample_points(-17, 180, 0.2, 60),
        *sample_points(-17.5, 179, 0.002, 40),
        *[(89.9, rng.uniform(-180, 180)) for _ in range(8)],
        *[(-16.5, 179.5)] * 30,
        (40.0, 40.0),
    ]
    points = {*positions, *sample_points(-17, 180, 6, 50)}
    sites = make_df(
        spark,
        SITE_SCHEMA,
        (dict(zip(SITE_SCHEMA.names, (n, *p))) for n, p in enumerate(positions)),
    )
    queries = make_df(
        spark,
        SITE_SCHEMA,
        (dict(zip(SITE_SCHEMA.names[1:], point)) for point in points),
    )

    actual = find_nearest_sites(
        queries, sites, count, 300, ["site"], beyond_km, crowded_cell
    )

    expected = []
    for point in points:
        ranked = sorted(
            (round(distance_km(point, p), 9), n) for n, p in enumerate(positions)
        )
        in_range = [
            n for km, n in ranked if km <= 300 and (beyond_km is None or km > beyond_km)
        ]
        expected += [(*point, n) for n in in_range[:count]]
    assert collect_rows(actual, "latitude", "longitude", "site") == sorted(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1_000, n) for n in range(1_001, 1_200)]
    edges += [tuple(rng.sample(range(-400, 0), 2)) for _ in range(220)]
    groups = {node: {node} for edge in edges for node in edge}
    for node, neighbor in edges:
        merged = groups[node] | groups[neighbor]
        groups.update(dict.fromkeys(merged, merged))

    edges_df = make_df(
        spark,
        build_schema(node=LONG, other=LONG),
        ({"node": a, "other": b} for a, b in edges),
    )
    actual = defaultdict(list)
    for node, component in collect_rows(connected_components(edges_df)):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(
        map(sorted, set(map(frozenset, groups.values())))
    )


def reference_sigma_clip(values):
    remaining, iterations = values, 0
    while len(remaining) > 1:
        mean, stddev = statistics.fmean(remaining), statistics.stdev(remaining)
        inliers = [
            value for value in remaining if abs(value - mean) < 3 * stddev + 1e-9
        ]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(values) - len(remaining),
                iterations,
                mean,
                stddev,
            )
        remaining, iterations = inliers, iterations + 1
    return 1, len(values) - 1, iterations, remaining[0], None


@pytest.mark.parametrize("max_values_in_memory", [MAX_VALUES_IN_MEMORY, 50])
def test_sigma_clipping_iterates_until_convergence(spark, max_values_in_memory):
    rng = Random(3)
    series = {
        "always large": [rng.uniform(9, 11) for _ in range(80)] + [-999.0, 40.0],
        "constant": [0.1] * 30,
        "large at first": [10 + n / 10 for n in range(49)] * 2 + [1e6, 1e4, 1e2],
        "many rounds": [0.0] * 100 + [10.0**n for n in range(-4, 36)],
        "single": [7.0],
    }
    days = (
        day("2020-01-01", v, city=name, wind_max=None)
        for name in series
        for v in series[name]
    )
    clipped = compute_clipped_profile(
        make_df(spark, schemas.HISTORY, days), 3.0, max_values_in_memory
    )
    actual = collect_rows(
        clipped, "city", "kept", "removed", "rounds", "clipped_mean", "clipped_std"
    )
    assert actual == [
        pytest.approx((name, *reference_sigma_clip(values)))
        for name, values in series.items()
    ]
    assert reference_sigma_clip(series["many rounds"])[2] == 40
