from skytally import schemas
from skytally.operators import anomalies
from tests.builders import DEFAULT_PLACE, day, make_df, make_reading
from tests.compare import collect_rows

CALM_MONTH = {
    "month": 1,
    "avg_temperature": 10.0,
    "avg_wind_speed": 8.0,
    "alert_probability": 0.1,
}
PROFILE = [
    {**DEFAULT_PLACE, **CALM_MONTH, "wind_std": 2.0},
    {**DEFAULT_PLACE, **CALM_MONTH, "city": "One day"},
    {
        **DEFAULT_PLACE,
        **CALM_MONTH,
        "city": "Stormy",
        "wind_std": 9.0,
        "alert_probability": 0.2,
    },
]

# Reading overrides, then the expected temperature, wind and alert flags, their OR and anomaly type.
DETECTION_CASES = [
    ({"temperature": 15.0}, (False, False, False, False, "none")),
    ({"temperature": 4.9}, (True, False, False, True, "temperature")),
    ({"windspeed": 12.0}, (False, False, True, True, "alert")),
    ({"windspeed": 12.1}, (False, True, True, True, "wind")),
    ({"windspeed": 30.0, "temperature": 30.0}, (True, True, True, True, "temperature")),
    ({"windspeed": 0.0}, (False, False, False, False, "none")),
    ({"windspeed": None}, (False, None, True, True, "alert")),
    ({"temperature": None}, (None, False, False, None, "none")),
    ({"city": "One day", "windspeed": 50.0}, (False, None, True, True, "alert")),
    ({"city": "Stormy", "windspeed": 21.0}, (False, False, False, False, "none")),
    ({"city": "Unknown"}, (None, None, False, None, "none")),
    ({"city": "Unknown", "windspeed": 50.0}, (None, None, None, None, "none")),
    ({"event_time": None, "temperature": 50.0}, (None, None, False, None, "none")),
]


def inputs(spark):
    readings = (
        make_reading(n, **overrides) for n, (overrides, _) in enumerate(DETECTION_CASES)
    )
    return make_df(spark, schemas.READING, readings), make_df(
        spark, schemas.DETECTION_PROFILE, PROFILE
    )


def test_rules_follow_three_valued_logic(spark):
    expected = [(n, *outputs) for n, (_, outputs) in enumerate(DETECTION_CASES)]
    assert collect_rows(anomalies.flag_readings(*inputs(spark))) == expected


def test_anomaly_reports_values_from_first_matching_rule(spark):
    detected = anomalies.detect_anomalies(*inputs(spark))
    assert collect_rows(
        detected, "reading_id", "variable", "observed_value", "expected_value"
    ) == [
        (1, "temperature", 4.9, 10.0),
        (2, "alert", None, 0.1),
        (3, "wind", 12.1, 8.0),
        (4, "temperature", 30.0, 10.0),
        (6, "alert", None, 0.1),
        (8, "alert", None, 0.1),
    ]


def test_sweep_matches_detector_for_unsorted_thresholds(spark):
    readings, profile = inputs(spark)
    sweep = anomalies.sweep_thresholds(readings, profile, [8, 4], [2], [0.3, 0.05])
    assert sweep.count() == 4
    for *thresholds, _, temp_count, wind_count, alert_count in collect_rows(sweep):
        detected = anomalies.detect_anomalies(
            readings, profile, anomalies.AnomalyRules(*thresholds)
        )
        assert collect_rows(detected.agg(*anomalies.counts_by_kind())) == [
            (temp_count, wind_count, alert_count)
        ]


def test_constant_wind_has_zero_variance_in_backtest(spark):
    constant_wind_days = [
        day(f"{year}-01-0{n}", wind_max=33.3)
        for year in range(2014, 2020)
        for n in (1, 2, 3)
    ]
    history = make_df(
        spark,
        schemas.HISTORY,
        [*constant_wind_days, day("2020-01-01", wind_max=33.3 + 1e-8)],
    )
    flagged = anomalies.backtest(history).where("wind_anomalies > 0")
    assert collect_rows(flagged, "year", "judged", "wind_anomalies") == [(2020, 1, 1)]
