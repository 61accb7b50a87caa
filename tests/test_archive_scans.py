"""Check that reading an archive for all places scans it only once."""

from skytally import schemas
from skytally.operators.grading import to_archive_format
from skytally.sources import layouts
from skytally.streaming.speed_layer import SpeedLayer
from tests.builders import DEFAULT_PLACE, make_df, make_reading
from tests.compare import collect_rows

# Synthetic edge cases: names that are missing, stored under a hash, or the same length as a hash.
EDGE_CASE_NAMES = ["007", "", None, "Ж" * 200, "{a}", "f" * 64]


def count_json_scans(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("FileScan json")


def test_account_scans_each_archive_once(spark, tmp_path, capsys):
    layer = SpeedLayer(spark, str(tmp_path))
    assert collect_rows(layer.account()) == []
    layer.reading_archive.append(
        to_archive_format(make_df(spark, schemas.READING, [make_reading(1)] * 2))
    )
    anomaly = {**DEFAULT_PLACE, "year": 2025, "month": 1, "variable": "wind"}
    layer.anomaly_archive.append(
        make_df(spark, layouts.ANOMALY_ARCHIVE.schema, [anomaly])
    )
    assert count_json_scans(layer.account(), capsys) == 2
    assert collect_rows(layer.account(), "city", "archived", "wind_anomalies") == [
        ("Alba", 2, 1)
    ]
