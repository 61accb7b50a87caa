import json
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skytally import schemas
from skytally.jobs.history import read_place_history
from skytally.operators.grading import to_archive_format
from skytally.schemas import INT, STRING, build_schema
from skytally.sources import layouts, versioned
from skytally.sources.layouts import TableLayout
from skytally.sources.scratch import new_workspace
from skytally.sources.versioned import VersionedTable
from tests.builders import day, make_df
from tests.compare import count_scanned_files, collect_rows, collect_values

KEY_VALUE_LAYOUT = TableLayout(build_schema(key=STRING, value=INT))
EDGE_CASE_NAMES = [
    "007",
    "1e3",
    "2020-01-01",
    "null",
    " Alba ",
    "ALBA",
    "a/b=c%20",
    "..",
    "_hidden",
    "line\nbreak",
    "nul\x00",
    "{a,b}*?[c]",
    "Zoë",
    "Ж" * 200,
    "%" * 100,
    "__HIVE_DEFAULT_PARTITION__",
    "x._COPYING_",
]


def pairs(spark, *rows):
    return make_df(
        spark,
        KEY_VALUE_LAYOUT.schema,
        ({"key": key, "value": value} for key, value in rows),
    )


def make_archived_readings(spark, *rows):
    return to_archive_format(make_df(spark, schemas.READING, rows))


def count_files_by_city(table_dir):
    return Counter(file.parent.name for file in table_dir.rglob("part-*.json"))


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_edge_case_partition_values_round_trip(spark, tmp_path, file_format):
    layout = replace(layouts.LANDED_HISTORY, format=file_format)
    names = [*EDGE_CASE_NAMES, "", None]
    rows = [
        day("2020-01-01", n, country=name, city=name) for n, name in enumerate(names)
    ]
    layout.write(make_df(spark, schemas.HISTORY, rows), str(tmp_path))
    expected = [(n, name or None, name or None) for n, name in enumerate(names)]
    assert (
        collect_rows(layout.read(spark, str(tmp_path)), "temp_max", "country", "city")
        == expected
    )


@pytest.mark.parametrize("name", ["007", "a/b=c%20", "Ж" * 200])
def test_place_filter_prunes_partitions(spark, tmp_path, name):
    rows = [
        day("2020-01-01", country=place_name, city=place_name)
        for place_name in EDGE_CASE_NAMES
    ]
    layouts.LANDED_HISTORY.write(make_df(spark, schemas.HISTORY, rows), str(tmp_path))
    for city in (None, name):
        filtered_df = read_place_history(spark, str(tmp_path), name, city)
        assert collect_values(filtered_df, "city") == [name]
        assert count_scanned_files(filtered_df) == 1


def test_landed_history_is_json_partitioned_by_country_and_city(spark, tmp_path):
    layouts.LANDED_HISTORY.write(
        make_df(spark, schemas.HISTORY, [day("n/a", None)]), str(tmp_path)
    )
    (file,) = tmp_path.glob("country=Norland/city=Alba/*.json")
    assert json.loads(file.read_text()) == {
        "date": "n/a",
        "temp_min": 0.0,
        "wind_max": 5.0,
    }


def test_existing_snapshot_stays_readable_after_replace(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_LAYOUT)
    assert collect_rows(table.read()) == []
    table.replace(pairs(spark, ("a", 1), ("b", 1)))
    snapshot_df = table.read()
    table.replace(pairs(spark, ("a", 2)))
    assert collect_rows(snapshot_df) == [("a", 1), ("b", 1)]
    assert collect_rows(table.read()) == [("a", 2)]


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_LAYOUT)
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(InterruptedError), table.versions.publishing() as version_dir:
        KEY_VALUE_LAYOUT.write(pairs(spark, ("half", 0)), version_dir)
        raise InterruptedError
    assert collect_rows(table.read()) == [("a", 1)]
    table.add(pairs(spark, ("b", 2)))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_add_upserts_rows_by_key(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_LAYOUT, keys=["key"])
    table.add(pairs(spark, (None, 1), ("a", 1), ("b", 1)))
    table.add(pairs(spark, (None, 2), ("c", 2)))
    assert collect_rows(table.read()) == [(None, 2), ("a", 1), ("b", 1), ("c", 2)]
    table.add(pairs(spark, (None, 3), ("a", None)))
    expected = [(None, 3), ("a", None), ("b", 1), ("c", 2)]
    assert collect_rows(table.read()) == expected
    table.consolidate()
    assert collect_rows(table.read()) == expected
    assert len(table.versions.current()) == 1


def test_partitioned_table_is_read_and_merged_by_period(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_LAYOUT, keys=["key"], period=F.length("key")
    )
    table.replace(pairs(spark, *(("x" * n, 0) for n in range(1, 6))))
    table.add(pairs(spark, ("xx", 1)))
    assert collect_values(table.read(), "value", by="key") == [0, 1, 0, 0, 0]
    assert collect_rows(table.read(F.col(versioned.PERIOD) == 2)) == [("xx", 1)]
    assert count_scanned_files(table.read(F.col(versioned.PERIOD) == 5)) == 1
    table.consolidate()
    assert collect_values(table.read(), "value", by="key") == [0, 1, 0, 0, 0]


def test_labelled_write_is_idempotent(spark, tmp_path):
    for value in (1, 2):
        VersionedTable(spark, str(tmp_path), KEY_VALUE_LAYOUT).add(
            pairs(spark, ("a", value)), "day 1/2: é.x"
        )
    assert collect_rows(
        VersionedTable(spark, str(tmp_path), KEY_VALUE_LAYOUT).read()
    ) == [("a", 1)]


def test_cleanup_deletes_only_versions_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "TIDY_EVERY", 3)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    VersionedTable(spark, str(tmp_path), KEY_VALUE_LAYOUT).replace(
        pairs(spark, ("a", 0))
    )
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_LAYOUT, keys=["key"])
    for value in (1, 2):
        table.add(pairs(spark, ("b", value)))
        table.tidy()
    assert sorted(path.name for path in tmp_path.glob("version=*")) == [
        "version=1",
        "version=4",
    ]
    assert collect_rows(table.read()) == [("a", 0), ("b", 2)]


def test_compaction_limits_version_count_without_rewriting_base_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "TIDY_EVERY", 4)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_LAYOUT, keys=["key"])
    expected = {str(n): n for n in range(5_000)}
    table.replace(pairs(spark, *expected.items()))
    for value in range(9):
        expected[str(value % 4)] = -value
        table.add(pairs(spark, (str(value % 4), -value)))
        snapshot_df = table.read()
        table.tidy()
        assert len(table.versions.current()) < 4
    assert table.versions.current()[0].version == 1
    assert len(list(tmp_path.glob("version=*"))) <= 5
    assert (
        dict(collect_rows(table.read())) == dict(collect_rows(snapshot_df)) == expected
    )


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_workspace_is_under_shared_checkpoint_dir():
    workspace = new_workspace(fake_session("yarn", "hdfs:/shared/"), "job")
    assert workspace.startswith("hdfs:/shared/job-")


def test_workspace_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace(fake_session("yarn", None), "job")
