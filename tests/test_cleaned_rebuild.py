"""Check that rebuilding the cleaned profile minimizes shuffles. All data errors are synthetic."""

import re
from datetime import date

import pytest

from skytally import schemas
from skytally.jobs.profiles import enriched_table, rebuild_cleaned_profile
from skytally.operators import partitioning
from skytally.operators.history import deduplicate
from skytally.operators.profiles import enrich_with_daily_stats, build_seasonal_profile
from skytally.operators.repairs import repair
from tests.builders import day, make_df
from tests.compare import assert_same_rows, collect_rows

EDGE_CASE_DAYS = [
    *[day("2020-01-01", 11.0)] * 3,
    day("2020-01-01", 12.0, wind_max=None),
    day("2020-01-02", -3.0, temp_min=9.0),
    day("2020-01-03", 55.0),
    day("2020-01-04", None, temp_min=None, wind_max=None),
    day("2020-01-05", float("nan"), temp_min=-999.0, wind_max=-1.0),
    day("2021-01-01", 10.0),
    day("2020-02-01", 40.0),
    day("2020-01-01", None, city="Brae"),
    day("2020-01-01", city=None),
    day("2020-01-01", country=""),
    day("2020-02-30"),
    day(None),
]


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan before execution."""

    def get_initial_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_initial_plan


def test_deduplicate_after_repair_adds_no_shuffle_or_sort(spark, plan_of):
    history = make_df(spark, schemas.HISTORY, EDGE_CASE_DAYS)
    plan = plan_of(deduplicate(repair(history, keep_month_key=True)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("keep_month_key", [False, True])
def test_deduplicates_edge_cases_with_and_without_month_key(spark, keep_month_key):
    days = deduplicate(
        repair(make_df(spark, schemas.HISTORY, EDGE_CASE_DAYS), keep_month_key)
    )
    assert collect_rows(days.drop("country")) == [
        ("Alba", date(2020, 1, 1), 11.0, 0.0, 5.0, 4),
        ("Alba", date(2020, 1, 2), 9.0, -3.0, 5.0, 1),
        ("Alba", date(2020, 1, 3), None, 0.0, 5.0, 1),
        ("Alba", date(2020, 2, 1), 40.0, 0.0, 5.0, 1),
        ("Alba", date(2021, 1, 1), 10.0, 0.0, 5.0, 1),
        ("Brae", date(2020, 1, 1), None, 0.0, 5.0, 1),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_DAYS, []])
def test_daily_stats_match_with_and_without_distinct_day_count(spark, rows):
    finite_rows = (row for row in rows if row["obs_date"] != "2020-01-05")
    days = deduplicate(make_df(spark, schemas.HISTORY, finite_rows))
    profile = build_seasonal_profile(days)
    expected = enrich_with_daily_stats(profile, days).toArrow()
    assert_same_rows(enrich_with_daily_stats(profile, days, days.count()), expected)


def test_partition_count_scales_with_distinct_day_count(spark, plan_of):
    days = make_df(spark, schemas.HISTORY, EDGE_CASE_DAYS)
    cores = spark.sparkContext.defaultParallelism

    def get_num_partitions(day_count):
        plan = plan_of(
            enrich_with_daily_stats(build_seasonal_profile(days), days, day_count)
        )
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])

    rows_per_wave = cores * partitioning.ROWS_PER_TASK
    assert get_num_partitions(0) == get_num_partitions(rows_per_wave) == 6 * cores
    assert get_num_partitions(10 * rows_per_wave) == 10 * get_num_partitions(
        rows_per_wave
    )


def test_rebuild_does_not_shuffle_value_counts(spark, tmp_path, monkeypatch, plan_of):
    table = enriched_table(spark, str(tmp_path))
    plans = []
    monkeypatch.setattr(table, "replace", lambda df: plans.append(plan_of(df)))
    history = make_df(spark, schemas.HISTORY, EDGE_CASE_DAYS)
    rebuild_cleaned_profile(table, history, make_df(spark, schemas.READING, []))
    (plan,) = plans
    assert not re.search(r"Exchange hashpartitioning\(.*value", plan)
