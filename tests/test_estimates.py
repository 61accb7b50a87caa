"""Check that approximate quantiles stay within their error bounds of the exact values."""

import math

import pytest

from skytally.plans import climate, profiles
from skytally.plans.shared_sql import HISTORY
from tests.compare import run_sql

SORTED_VALUES = """
    list(temp_max ORDER BY temp_max) FILTER (temp_max IS NOT NULL) AS temp,
    list(wind_max ORDER BY wind_max) FILTER (wind_max IS NOT NULL) AS wind"""


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact(result, exact, *keys):
    """Pair each estimated row with the exact row that has the same key."""
    estimated, exact = (
        {tuple(row[key] for key in keys): row for row in table.to_pylist()}
        for table in (result.toArrow(), exact)
    )
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def assert_quantiles(row, prefix, probabilities, sorted_values, error):
    estimates = [row[f"{prefix}_{name}"] for name in probabilities]
    if not sorted_values:
        assert estimates == [None] * len(probabilities)
        return
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities.values()):
        min_rank = max(math.floor((probability - error) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((probability + error) * len(sorted_values)), len(sorted_values)
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_temp_and_wind_quantiles(pairs, probabilities, error):
    for row, exact in pairs:
        for prefix in ("temp", "wind"):
            assert row[f"{prefix}_count"] == len(exact[prefix] or [])
            assert_quantiles(row, prefix, probabilities, exact[prefix], error)


def test_profile_quartiles(spark, data_dir):
    query = f"""
        WITH {HISTORY} SELECT country, city, month, {SORTED_VALUES} FROM history GROUP BY ALL"""
    result = profiles.approx_profile_quartiles(spark, data_dir)
    pairs = pair_with_exact(
        result, run_sql(query, data_dir), "country", "city", "month"
    )
    assert_temp_and_wind_quantiles(
        pairs, {"q25": 0.25, "median": 0.5, "q75": 0.75}, error=0.0001
    )


def test_country_quantiles(spark, data_dir):
    query = f"""
        WITH {HISTORY} SELECT country, year, {SORTED_VALUES}
        FROM history GROUP BY ROLLUP (country, year)"""
    result = climate.approx_country_quantiles(spark, data_dir)
    pairs = pair_with_exact(result, run_sql(query, data_dir), "country", "year")
    assert_temp_and_wind_quantiles(
        pairs, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, error=0.02
    )
