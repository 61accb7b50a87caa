import re

from skytally import schemas
from skytally.operators import partitioning
from skytally.operators.readings import find_flatlines
from tests.builders import make_df, make_reading
from tests.compare import collect_rows, collect_values


def test_shuffle_partitions_scale_with_row_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in (cores, 3 * cores):
        readings_df = make_df(
            spark,
            schemas.READING,
            (make_reading(n, 90 * n) for n in range(20 * num_partitions)),
        )
        flatlines_df = find_flatlines(readings_df)
        flatlines_df.explain()
        plan = capsys.readouterr().out
        first_shuffle = plan[plan.rindex("Exchange") :]
        assert re.match(
            rf"Exchange hashpartitioning\(day_hash#\d+, {num_partitions}\)",
            first_shuffle,
        )
        assert "Sort" not in first_shuffle and plan.count("Exchange") == 2
        assert collect_rows(flatlines_df, "observations") == [(20 * num_partitions,)]


def test_single_different_value_splits_flatline(spark):
    temperatures = [1.0, 1.0, 2.0, 1.0, 1.0, 1.0, 3.0, 1.0]
    rows = (
        make_reading(n, n, temperature=value) for n, value in enumerate(temperatures)
    )
    readings_df = make_df(spark, schemas.READING, rows)
    for min_observations, expected_lengths in ((1, [2, 1, 3, 1, 1]), (2, [2, 3])):
        assert (
            collect_values(
                find_flatlines(readings_df, min_observations),
                "observations",
                by="stuck_from",
            )
            == expected_lengths
        )
