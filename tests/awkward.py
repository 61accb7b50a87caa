"""Small synthetic input tables that cover many edge cases.

They include boundary values, tied and microsecond-precision timestamps, unordered IDs, names that
are unsafe in file paths, and deliberately malformed payloads.
"""

import json
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

from skytally.sources.tables import INPUT_TABLES
from tests.builders import at_minute, write_parquet

# Country, city, latitude and longitude. The first six lie around the date line.
GEOCODED_PLACES = [
    ("007", "a/b=c%20, d.", -17.2, 179.9),
    ("007", "Zoë", -17.3, -179.95),
    ("007", " zoë ", -17.3, -179.95),
    ("Îles", "Zoë", -16.1, 179.1),
    ("Îles", "Ж" * 140, -18.0, -179.0),
    ("Îles", "__HIVE_DEFAULT_PARTITION__", -17.9, 178.6),
    ("Pole", "{top}", 89.95, 10.0),
]
UNGEOCODED_PLACES = [
    ("Pole", "Lost"),
    ("", "Zoë"),
    (None, "Zoë"),
    ("007", ""),
    (None, None),
]
PLACE_NAMES = [place[:2] for place in GEOCODED_PLACES] + UNGEOCODED_PLACES

TEMPERATURES = [
    None,
    -999.0,
    0.0,
    9.0,
    14.5,
    20.0,
    24.9,
    25.0,
    35.0,
    35.1,
    36.0,
    60.0,
    250.0,
]
WINDS = [None, -1.0, 0.0, 4.0, 9.9, 10.0, 20.0, 20.1, 31.0, 60.0, 61.0]
DIRECTIONS = [None, 0.0, 11.25, 11.2, 180.0, 348.75, 360.0, 999.0]
BAD_DATES = [
    None,
    "",
    "n/a",
    "2019-02-30",
    "2020-1-1",
    "2020-01-01 ",
    "2020-01-01T00:00",
]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2025-02-30T10:00",
    "2025-01-01",
    "1/1/2025 10h00",
    20250101,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "7",
    "null",
    "ping",
    "[{}]",
    '{"city": "Zo',
    '{"city": "Zoë"} more',
    "{}",
]
NON_NUMERIC_VALUES = [None, "12.5", " -1e1 ", "n/a", "NaN", "", True, [1], {"value": 1}]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all input tables to `output_dir`."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(
            output_dir / f"{name}.parquet", schema, generate_edge_case_rows(name)
        )


def generate_edge_case_rows(table_name: str) -> list[dict]:
    """Generate the rows of one input table deterministically."""
    rng = Random(table_name)
    rows = _ROW_GENERATORS[table_name](rng)
    id_column = INPUT_TABLES[table_name].names[0]
    if id_column.endswith("_id"):
        for row, row_id in zip(rows, rng.sample(range(-50, 10_000), len(rows))):
            row[id_column] = row_id
    rng.shuffle(rows)
    return rows


def _place_fields(place: tuple) -> dict:
    return {"country": place[0], "city": place[1]}


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for place in GEOCODED_PLACES + UNGEOCODED_PLACES:
        minute, values = -1500, {}
        for _ in range(rng.randrange(60, 130)):
            minute += rng.choice([0, 1, 1, 2, 5, 15, 30, 31, 60, 61, 240])
            if not values or rng.random() < (0.08 if place[0] == "Pole" else 0.8):
                values = {
                    "temperature": rng.choice(TEMPERATURES),
                    "windspeed": rng.choice(WINDS),
                }
            coordinates = place[2:] or rng.choice(
                [(None, None), (-17.25, 180.0), (89.9, -170.0), (5.0, 5.0)]
            )
            event_time = at_minute(minute) + timedelta(
                microseconds=rng.choice([0, 0, 0, 1_999])
            )
            rows.append(
                {
                    **_place_fields(place),
                    **dict(zip(("latitude", "longitude"), coordinates)),
                    **values,
                    "winddirection": rng.choice(DIRECTIONS),
                    "event_time": rng.choice(
                        [event_time] * 30 + [None, at_minute(minute - 300_000)]
                    ),
                    "arrived_at": at_minute(
                        minute + rng.choice([0, 0, 0, 0, -2, 0.51, 7, 200])
                    ),
                }
            )
    return rows + [{"arrived_at": at_minute(9_000)}]


def _generate_day_values(rng: Random, day: date) -> dict:
    seasonal_temp = 18 + 6 * math.cos(2 * math.pi * day.toordinal() / 365.25)
    heat_wave_offset = 9 if day.toordinal() % 61 < 5 else 0
    values = {
        "temp_max": round(seasonal_temp + heat_wave_offset + rng.gauss(0, 2), 1),
        "temp_min": round(seasonal_temp - 8 + rng.gauss(0, 2), 1),
        "wind_max": round(abs(rng.gauss(8, 4)), 1),
    }
    if rng.random() < 0.1:
        measure = rng.choice(list(values))
        values[measure] = rng.choice(
            [None] * 9 + (WINDS if "wind" in measure else TEMPERATURES)
        )
    return values


def _generate_daily_history(rng: Random) -> list[dict]:
    rows = []
    for place, num_days in zip(
        PLACE_NAMES, [1500, 800, 400, 400, 100, 20, 400, 1, 30, 30, 30, 30]
    ):
        for days_ago in range(num_days):
            day = date(2025, 1, 2) - timedelta(days=days_ago)
            row = {
                **_place_fields(place),
                "obs_date": str(day),
                **_generate_day_values(rng, day),
            }
            conflicting_row = {**row, **_generate_day_values(rng, day)}
            bad_date_row = {**row, "obs_date": rng.choice(BAD_DATES)}
            null_measures_row = {**_place_fields(place), "obs_date": str(day)}
            edge_cases = [
                [],
                [row, row],
                [row, conflicting_row],
                [bad_date_row],
                [null_measures_row],
                [row, null_measures_row],
            ]
            rows += rng.choice([[row]] * 30 + edge_cases)
    for day in (date(2024, 6, 1) + timedelta(days=n) for n in range(40)):
        values = _generate_day_values(rng, day)
        values |= {
            name: values[name] and values[name] * 1.8 + 32
            for name in ("temp_max", "temp_min")
        }
        rows.append(
            {"country": "Pole", "city": "Fahrenheit", "obs_date": str(day), **values}
        )
    return rows + [
        {},
        {"country": "Pole", "city": "Undated", "obs_date": "n/a", "temp_max": 1.0},
    ]


def _corrupt_fields(rng: Random, document: dict, numeric_fields: list[str]) -> dict:
    """Return the document, randomly unchanged or with missing, mistyped or unknown fields."""
    dropped_field = rng.choice(list(document))
    return rng.choice(
        [document] * 5
        + [{name: value for name, value in document.items() if name != dropped_field}]
        + [{**document, rng.choice(numeric_fields): rng.choice(NON_NUMERIC_VALUES)}] * 2
        + [
            {
                "relay": {"city": 'say "x": 1'},
                "tags": ["a"],
                "resent": False,
                **document,
            }
        ]
    )


def _generate_payload(rng: Random, document: dict) -> str | None:
    return (
        rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.12 else json.dumps(document)
    )


def _generate_observation(rng: Random) -> dict:
    base_time = at_minute(rng.randrange(-900, 900)).strftime("%Y-%m-%dT%H:%M")
    valid_times = [
        base_time + suffix
        for suffix in ("", "", ":30", ":30.25", "Z", "+05:30", ":10-03:00")
    ]
    return {
        "temperature": rng.choice(TEMPERATURES),
        "windspeed": rng.choice(WINDS),
        "winddirection": rng.randrange(361),
        "time": rng.choice(valid_times * 4 + BAD_TIMES),
    }


def _generate_reading_messages(rng: Random) -> list[dict]:
    rows = []
    for _ in range(400):
        place = _place_fields(rng.choice([*PLACE_NAMES, ("007", 12)]))
        document = {
            **place,
            "latitude": 1.5,
            "longitude": -2,
            **_generate_observation(rng),
        }
        payload = _generate_payload(
            rng,
            _corrupt_fields(rng, document, ["latitude", "temperature", "windspeed"]),
        )
        rows.append({"arrived_at": at_minute(rng.randrange(50)), "payload": payload})
    return rows


def _generate_history_messages(rng: Random) -> list[dict]:
    existing_rows = [
        row for row in generate_edge_case_rows("daily_history") if len(row) == 6
    ]
    rows = []
    for _ in range(400):
        day = date(2025, 1, 6) - timedelta(days=rng.randrange(12))
        new_row = {
            **_place_fields(rng.choice([*PLACE_NAMES, ("New", "Town")])),
            **_generate_day_values(rng, day),
        }
        row = rng.choice([rng.choice(existing_rows), {**new_row, "obs_date": str(day)}])
        document = {name.removeprefix("obs_"): value for name, value in row.items()}
        payload = _generate_payload(
            rng, _corrupt_fields(rng, document, ["temp_max", "temp_min", "wind_max"])
        )
        rows.append({"arrived_at": at_minute(rng.randrange(5)), "payload": payload})
    return rows


def _generate_current_responses(rng: Random) -> list[dict]:
    rows = []
    for _ in range(150):
        weather = _corrupt_fields(
            rng, _generate_observation(rng), ["temperature", "windspeed"]
        )
        body = {
            "latitude": 1.0,
            "current_weather": rng.choice([weather] * 9 + [None, 5, {}]),
        }
        coordinate_request = {
            "asked_latitude": "48.850",
            "asked_longitude": rng.choice([" 2,3", None]),
        }
        request = rng.choice(
            [_place_fields(rng.choice(PLACE_NAMES)), coordinate_request]
        )
        rows.append(
            {
                "fetched_at": at_minute(0),
                **request,
                "body": _generate_payload(rng, body),
            }
        )
    return rows


def _generate_archive_responses(rng: Random) -> list[dict]:
    rows = []
    for _ in range(40):
        days = [
            date(2024, 1, 1) + timedelta(days=9 * n) for n in range(rng.randrange(45))
        ]
        daily = {"time": [rng.choice([str(day)] * 60 + BAD_DATES) for day in days]}
        for field in ("temperature_2m_max", "temperature_2m_min", "windspeed_10m_max"):
            candidate_values = [float(n) for n in range(30)] + rng.choice(
                [[None]] * 4 + [NON_NUMERIC_VALUES]
            )
            length = len(days) + rng.choice([0, 0, 0, -3, 3])
            if rng.random() < 0.9:
                daily[field] = rng.choices(candidate_values, k=max(length, 0))
        request = _place_fields(rng.choice(PLACE_NAMES[:9]))
        rows.append(
            {
                "fetched_at": at_minute(0),
                **request,
                "body": _generate_payload(rng, {"daily": daily}),
            }
        )
    return rows


def _generate_geocode_responses(rng: Random) -> list[dict]:
    def make_result(latitude: float | None, longitude: float | None) -> dict:
        return {"latitude": latitude, "longitude": longitude}

    failures = [None, [], [None], [make_result(1.0, None), make_result(2.0, 2.0)]]
    rows = [
        {"fetched_at": at_minute(120), **_place_fields(place), "results": results}
        for place in PLACE_NAMES[:9]
        for results in rng.sample(failures, rng.randrange(1, 4))
    ]
    for place in GEOCODED_PLACES:
        best_result, stale_result = make_result(*place[2:]), make_result(40.0, 40.0)
        rows.append(
            {
                "fetched_at": at_minute(0),
                **_place_fields(place),
                "results": [stale_result],
            }
        )
        rows += [
            {
                "fetched_at": at_minute(60),
                **_place_fields(place),
                "results": [best_result, stale_result],
            }
            for _ in range(2)
        ]
    return rows


_ROW_GENERATORS = {
    "readings": _generate_readings,
    "reading_messages": _generate_reading_messages,
    "daily_history": _generate_daily_history,
    "history_messages": _generate_history_messages,
    "current_responses": _generate_current_responses,
    "archive_responses": _generate_archive_responses,
    "geocode_responses": _generate_geocode_responses,
}
