"""Tests for message parsing and serialization. All malformed payloads are synthetic."""

import json

from pyspark.sql import functions as F

from skytally import schemas
from skytally.operators import responses
from skytally.operators.grading import (
    with_alert_levels,
    to_graded_messages,
    graded_readings,
)
from skytally.operators.messages import (
    count_field_types,
    parse_live,
    validate_history_messages,
    validate_live_messages,
)
from tests.builders import (
    DEFAULT_PLACE,
    at_minute,
    make_df,
    make_messages,
    make_reading,
)
from tests.compare import assert_same_rows, collect_rows, collect_values

TIME = "2025-01-01T00:00"
NON_OBJECT_PAYLOADS = [
    '{"temperature": 1, "city": "Al',
    '{"temperature": 1, "relay": {"hops": 1}',
    '{"temperature": 1} and more',
    '{"temperature": 1}{"temperature": 2}',
    '{"temperature": 1}, {"temperature": 2}',
    '{"temperature": 1}]',
    '{"temperature": 1}], "x": [1',
    '1], "values": [{"temperature": 1}',
    '{"temperature": 1}], "closed": true}',
    '{"temperature": 1}, {"x": [1',
    '{"temperature": 1}, {}]}',
    '{"temperature": 1, "city": "bad \\q}',
    '{"temperature": 1,}',
    '[{"temperature": 1}]',
    "{'temperature': 1}",
    '{"temperature": NaN}',
    '"text"',
    "null",
    "12",
]


def make_messages_df(spark, *payloads):
    return make_df(spark, schemas.MESSAGE, make_messages(*payloads))


def test_malformed_or_non_object_payloads_parse_to_nulls(spark):
    validated_df = validate_live_messages(make_messages_df(spark, *NON_OBJECT_PAYLOADS))
    expected = [(None, None, "not_object")] * len(NON_OBJECT_PAYLOADS)
    assert collect_rows(validated_df, "city", "temperature", "reason") == expected


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payload = {
        "latitude": "48.85",
        "longitude": [1],
        "city": 12,
        "windspeed": "NaN",
        "temperature": 7,
    }
    parsed_df = parse_live(make_messages_df(spark, payload))
    assert collect_rows(parsed_df, *payload) == [(None, None, "12", None, 7.0)]


def test_lenient_parsing_recovers_quoted_numbers(spark):
    messages_df = make_messages_df(
        spark,
        {"latitude": " 48.85", "longitude": 2, "windspeed": "n/a"},
        '{"latitude": "1"',
    )
    parsed_df = parse_live(messages_df, lenient=True)
    columns = ("message_id", "latitude", "longitude", "windspeed", "recovered_fields")
    assert collect_rows(parsed_df, *columns) == [
        (0, 48.85, 2.0, None, 1),
        (1, None, None, None, 0),
    ]


def test_live_validation_reports_first_matching_rejection_reason(spark):
    cases = [
        (None, "empty"),
        ("  ", "empty"),
        ({"windspeed": "3", "time": "never"}, "bad_type"),
        ({}, "bad_time"),
        (
            {
                "time": TIME,
                "temperature": -999,
                "windspeed": None,
                "city": 5,
                "extra": [1],
            },
            None,
        ),
    ]
    validated_df = validate_live_messages(
        make_messages_df(spark, *(payload for payload, _ in cases))
    )
    assert collect_values(validated_df, "reason", by="message_id") == [
        reason for _, reason in cases
    ]


def test_history_validation_requires_place_and_valid_date(spark):
    messages_df = make_messages_df(
        spark,
        {"country": "", "city": "Alba", "date": "2020-01-01"},
        {**DEFAULT_PLACE, "date": "2019-02-30"},
        {**DEFAULT_PLACE, "date": "2020-01-01", "temp_max": "warm"},
    )
    reasons = collect_values(
        validate_history_messages(messages_df), "reason", by="message_id"
    )
    assert reasons == ["no_place", "bad_date", None]


def test_filter_does_not_duplicate_json_parsing(spark, tmp_path, capsys):
    make_messages_df(spark, {}).write.parquet(str(tmp_path / "topic"))
    validate_live_messages(spark.read.parquet(str(tmp_path / "topic"))).where(
        "reason IS NULL"
    ).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_field_type_counts_use_last_value_of_duplicate_key(spark):
    long_payload = json.dumps({"a": 'x\\"' * 50_000})
    messages_df = make_messages_df(
        spark, '{"a": 1, "A": {"b": 2}, "a": "1", "": null}', long_payload, '{"a": tru'
    )
    type_counts_df = count_field_types(messages_df.withColumn("topic", F.lit("live")))
    assert collect_rows(type_counts_df, "field_name", "json_type", "messages") == [
        ("", "null", 1),
        ("A", "object", 1),
        ("a", "string", 2),
    ]


def test_graded_messages_omit_nulls_and_round_trip(spark):
    rows = [
        make_reading(1, 0.123456 / 60, city='Zoë "x"', windspeed=None),
        {"reading_id": 2, "arrived_at": at_minute(2)},
    ]
    graded_df = with_alert_levels(make_df(spark, schemas.READING, rows))
    messages_df = to_graded_messages(graded_df)
    assert json.loads(collect_values(messages_df, "payload", by="message_id")[1]) == {
        "wind_alert_level": "level_2",
        "heat_alert_level": "level_2",
    }
    parsed_df = graded_readings(messages_df)
    assert_same_rows(parsed_df, graded_df.select(*parsed_df.columns))


def test_archive_response_yields_one_row_per_date_entry(spark):
    daily = {
        "time": ["2020-01-01", None, "2020-01-03"],
        "temperature_2m_max": [1.5, "n/a", 3, 4],
        "windspeed_10m_max": [7],
    }
    response = {
        "response_id": 9,
        "fetched_at": at_minute(0),
        **DEFAULT_PLACE,
        "body": json.dumps({"daily": daily}),
    }
    daily_df = responses.parse_archive_responses(
        make_df(spark, schemas.ARCHIVE_RESPONSE, [response]),
        make_df(spark, schemas.PLACE_KEY, [DEFAULT_PLACE]),
    )
    assert collect_rows(daily_df, "day_index", "obs_date", *schemas.DAY_MEASURES) == [
        (0, "2020-01-01", 1.5, None, 7.0),
        (1, None, None, None, None),
        (2, "2020-01-03", 3.0, None, None),
    ]
    first_payload = collect_values(
        responses.history_messages(daily_df), "payload", by="message_id"
    )[0]
    assert json.loads(first_payload) == {
        **DEFAULT_PLACE,
        "date": "2020-01-01",
        "temp_max": 1.5,
        "wind_max": 7.0,
    }
