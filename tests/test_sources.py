"""Tests for readers and storage. All file contents, including the malformed ones, are synthetic."""

import csv
import io
import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from kerbline import Month, schemas
from kerbline.functions.vectors import one_hot
from kerbline.queries import files
from kerbline.sources import monthly, side_files, storage
from kerbline.sources.folder import DataFolder
from kerbline.sources.results import ResultFolder
from kerbline.sources.snapshots import SnapshotTable
from tests.comparison import assert_same_rows
from tests.made_up import make_df, make_square, write_data_folder, write_table

WEATHER_HEADER = ",".join(schemas.HOURLY_WEATHER.names)
POLYGON = {"type": "Polygon", "coordinates": [make_square(1043361.73, 0.1 + 0.2, 1e-7)]}
DIRTY_FILES = {
    "weather_a b+[1]%20.csv": (
        f"{WEATHER_HEADER}\r\n"
        '2024-03-10T02:00:00,1.5,n/a,,0.0,"rain,snow",1,2,3," Say ""hi"" ",A,surplus\r\n'
        "\r\n"
        '2024-03-1,4.5,"",7\r\n'
        "   \r\n"
        "2024-03-11T00:00:00,72F,5d,0x1p3,.5,,+1.,1e,-\r\n"
        "2024-02-30T00:00:00,-1e1"
    ),
    "weather_../../only_a_header.csv": WEATHER_HEADER,
    "holidays_1.csv": '﻿Date,Name,Day\r\n2025-01-31," Fête, la ",Friday,x\r\n,,\r\n\r\n',
    "holidays_{2},.csv": "When,What\n2025-13-01,No such month\n \n2025-01-31\n2025-01-31\n",
    "lookup_1.csv": 'Id,B,Z,S\n1, N/A,"A ""B"", C ",N/A\nx,n/a\n1.5,,,Core,more\n1,"N/A",\n\t\n',
    "shapes_1.geojsonl": "\n".join(
        [
            json.dumps(
                {"properties": {"OBJECTID": 1, "LocationID": 5}, "geometry": POLYGON}
            ),
            '{"geometry": {"type": "MultiPolygon", "coordinates": [[[[1, 2]]], [[], [[3, 4]]]]}}',
            ' {"properties": {"LocationID": 5}, "geometry": null} \r',
            '{"geometry": {"type": "Point", "coordinates": [1, 2]}}',
            '{"properties": 7, "geometry": {"type": "Polygon"}}',
            '{"id": 1, "id": 2, "properties": {"LocationID": 3, "LocationID": 4}}',
            '{"geometry": {"type": tru}}',
            "{}",
            *(
                "",
                "null",
                "[{}]",
                "{} {}",
                "{},{}",
                '{"cut": {}',
                "{'single': 1}",
                "{} junk",
            ),
        ]
    ),
    "notes_weather_.txt": "neither of them",
}


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("dirty"), side_files=list(DIRTY_FILES.items())
    )


def read_side_files(data_dir, prefix):
    file_records = pq.read_table(f"{data_dir}/side_files.parquet").to_pylist()
    return [
        tuple(file.values())
        for file in file_records
        if file["file_name"].startswith(prefix)
    ]


def parse_csv(text, parsers):
    """Parse the rows after the header with Python's CSV reader; unparseable values become None."""

    def parse_cell(cell, parser):
        try:
            return parser(cell) if cell else None
        except ValueError:
            return None

    _, *lines = filter(None, csv.reader(io.StringIO(text)))
    return [
        list(map(parse_cell, line + [""] * len(parsers), parsers)) for line in lines
    ]


def parse_feature(line):
    try:
        feature = json.loads(line)
    except ValueError:
        return None
    if not isinstance(feature, dict):
        return None
    properties = (
        feature["properties"] if isinstance(feature.get("properties"), dict) else {}
    )
    geometry_type, coordinates = map(
        (feature.get("geometry") or {}).get, ("type", "coordinates")
    )
    polygons = {
        "MultiPolygon": coordinates,
        "Polygon": coordinates and [coordinates],
    }.get(geometry_type)
    vertex_count = sum(len(ring) for polygon in polygons or [] for ring in polygon)
    return (
        properties.get("OBJECTID"),
        properties.get("LocationID"),
        geometry_type,
        polygons,
        vertex_count,
    )


@pytest.mark.parametrize("data_dir", ["small", "dirty", "empty"], indirect=True)
class TestDeliveredFiles:
    def test_weather(self, spark, data_dir):
        parsers = [datetime.fromisoformat, *[float] * 4, str, *[float] * 3, str, str]
        weather_files = read_side_files(data_dir, "weather_")
        expected = [
            (name, *row)
            for name, text in weather_files
            for row in parse_csv(text, parsers)
        ]
        assert_same_rows(
            files.scan_weather_csv(spark, data_dir).collect(), expected, tolerance=0
        )

    def test_holidays(self, spark, data_dir):
        parsers = [date.fromisoformat, str, str]
        holiday_files = read_side_files(data_dir, "holidays_")
        expected = [
            row for _, text in holiday_files for row in parse_csv(text, parsers)
        ]
        assert_same_rows(files.scan_holiday_csvs(spark, data_dir).collect(), expected)

    def test_zone_lookup(self, spark, data_dir):
        parsers = [int, *[lambda cell: None if cell == "N/A" else cell] * 3]
        lookup_files = read_side_files(data_dir, "lookup_")
        expected = [row for _, text in lookup_files for row in parse_csv(text, parsers)]
        assert_same_rows(files.scan_zone_lookup(spark, data_dir).collect(), expected)

    def test_zone_shapes(self, spark, data_dir):
        lines = [
            line
            for _, text in read_side_files(data_dir, "shapes_")
            for line in text.split("\n")
        ]
        expected = filter(None, map(parse_feature, lines))
        assert_same_rows(
            files.scan_zone_shapes(spark, data_dir).collect(), expected, tolerance=0
        )


def test_empty_holiday_file_list_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one"):
        side_files.read_holiday_csvs(spark, [])


def test_weather_schema_can_be_inferred(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_text(
        "datetime,precip,name\n2024-03-10T02:00:00,0.5,x\n"
    )
    weather = side_files.read_weather_csv(spark, str(tmp_path), schema=None)
    assert weather.columns == ["file_name", "datetime", "precip", "name"]
    assert weather.collect() == [("a b+c.csv", datetime(2024, 3, 10, 2), 0.5, "x")]


def test_data_folder_reads_published_file_formats(spark, tmp_path):
    for month, data_type in (("2023-05", schemas.INT), ("late/2023-06", schemas.LONG)):
        path = tmp_path / f"raw_trips.parquet/{month}.parquet"
        write_table(path, [(7,)], schemas.build_schema(PULocationID=data_type))
    (tmp_path / "hourly_weather.csv").write_text(
        "name,datetime,dew,feelslike,precip,preciptype\nCity,2023-05-01T00:00:00,1,2,0,\n"
    )
    (tmp_path / "public_holidays.csv").write_text(
        "Date,Holiday,WeekDay\n2023-05-01,A,Monday\n"
    )
    (tmp_path / "zone_lookup.csv").write_text(DIRTY_FILES["lookup_1.csv"])
    (tmp_path / "zone_shapes.geojsonl").write_text(DIRTY_FILES["shapes_1.geojsonl"])

    inputs = DataFolder(spark, str(tmp_path))
    assert inputs.trips().select("pulocationid", "tips").collect() == [(7, None)] * 2
    assert inputs.weather().select("feelslike", "preciptype").collect() == [(2.0, None)]
    assert inputs.holidays().collect() == [(date(2023, 5, 1), "A", "Monday")]
    assert (inputs.zone_lookup().count(), inputs.zone_shapes().count()) == (5, 7)


def make_monthly_df(spark, *rows):
    return make_df(spark, list(rows), "month int, name string").withColumn(
        "year", F.lit(2023)
    )


def write_months(df, folder, month_numbers):
    months = [Month(2023, number) for number in month_numbers]
    return monthly.write_by_month(df, folder, months).drop("year")


def test_write_by_month_writes_or_overwrites_only_listed_partitions(spark, tmp_path):
    folder = str(tmp_path)
    initial_df = make_monthly_df(
        spark, (4, "unlisted"), (5, "a"), (6, "b"), (7, "c"), (None, "undated")
    )
    write_months(initial_df, folder, [5, 6, 7])
    may_files = sorted(tmp_path.glob("year=2023/month=5/*"))

    result_df = write_months(
        make_monthly_df(spark, (5, "unlisted"), (6, "new")), folder, [6, 7]
    )
    assert sorted(result_df.collect()) == [(5, "a"), (6, "new")]
    assert sorted(tmp_path.glob("year=2023/month=5/*")) == may_files != []
    assert {path.name for path in tmp_path.glob("*/month=*")} == {
        "month=5",
        "month=6",
        "month=7",
    }


def test_failed_write_leaves_partition_unchanged(spark, tmp_path):
    write_months(make_monthly_df(spark, (5, "a")), str(tmp_path), [5])
    failing_df = spark.range(1).selectExpr(
        "5 month", "string(raise_error('lost')) name", "2023 year"
    )
    with pytest.raises(SparkRuntimeException):
        write_months(failing_df, str(tmp_path), [5])
    assert spark.read.parquet(str(tmp_path)).collect() == [("a", 2023, 5)]


def test_output_folder_with_unmanaged_files_is_rejected(spark, tmp_path):
    unmanaged_file = tmp_path / "month=5" / "theirs.parquet"
    write_table(unmanaged_file, [])
    with pytest.raises(FileExistsError):
        write_months(make_monthly_df(spark, (5, "a")), str(tmp_path), [5])
    with pytest.raises(FileExistsError):
        ResultFolder(spark, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == [unmanaged_file.parent, unmanaged_file]


def test_read_chunks_applies_glob_pattern_and_declared_schema(spark, tmp_path):
    chunk_df = make_monthly_df(spark, (5, "undeclared")).withColumn(
        "vec", one_hot(F.lit(1), 2)
    )
    for name in ("chunk_5.parquet", "backup_5.parquet"):
        chunk_df.write.parquet(str(tmp_path / name))
    schema = schemas.build_schema(
        vec=schemas.VECTOR, month=schemas.INT, absent=schemas.DOUBLE
    )

    result_df = monthly.read_chunks(spark, str(tmp_path), "chunk_*.parquet", schema)
    assert result_df.collect() == [(Vectors.dense(0, 1), 5, None)]
    assert monthly.read_chunks(spark, str(tmp_path), "month=*", schema).isEmpty()
    with pytest.raises(AnalysisException):
        monthly.read_chunks(
            spark, str(tmp_path / "mistyped"), "chunk_*.parquet", schema
        )


def test_snapshot_with_incomplete_commit_is_ignored(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), schemas.build_schema(id=schemas.LONG))
    assert (table.read().count(), table.notes()) == (0, {})
    table.publish(spark.range(1), step=1)
    table.publish(spark.range(5), step=2)
    storage.write_json(spark, f"{tmp_path}/slot_1/_commit.json", None)
    assert (table.read().count(), table.notes()) == (1, {"step": 1})
    for step in (2, 3):
        table.publish(table.read().union(table.read()), step=step)
    assert (table.read().count(), table.notes()) == (4, {"step": 3})


def test_truncated_state_file_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "state.json").write_text('{"edition": "ab')
    assert storage.read_json(spark, f"{tmp_path}/state.json") is None


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(storage.new_scratch_path(spark, "work")) for _ in range(2))
    assert first != second and first.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "work")
