"""Builders for small test tables. All values are synthetic, including deliberately invalid ones."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline import schemas

SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "hourly_weather": schemas.HOURLY_WEATHER,
    "public_holidays": schemas.PUBLIC_HOLIDAYS,
    "zone_lookup": schemas.ZONE_LOOKUP,
    "zone_shapes": schemas.ZONE_SHAPES,
    "side_files": schemas.SIDE_FILES,
}
NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)
FIRST_HOUR = datetime(2023, 5, 1)


def make_trip(**overrides) -> dict:
    """Return a valid trip record with optional field overrides."""
    return {
        "hvfhs_license_num": "HV0003",
        "pickup_datetime": datetime(2023, 6, 1, 8, 30),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_miles": 2.0,
        "trip_time": 900,
        "tips": 2.5,
        "driver_pay": 10.0,
    } | overrides


def make_square(x: float, y: float, side: float) -> list[list[float]]:
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: list, schema: StructType = schemas.RAW_TRIPS) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_data_folder(folder: Path, **tables: list) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def make_edge_case_tables() -> dict[str, list]:
    """Build tables with nulls, NaN/inf, boundary values, duplicates, zone skew, gaps and invalid shapes."""
    rng = random.Random(7)
    hours = [FIRST_HOUR + timedelta(hours=17 * step) for step in range(-2, 305)]
    return {
        "raw_trips": _make_edge_case_trips(rng, hours),
        "hourly_weather": _make_edge_case_weather(rng, hours),
        "public_holidays": [
            *((hour.date(), "Lantern Day", "Monday") for hour in hours[5::40]),
            (hours[5].date(), 'The "Second" Name, regional', None),
            (None, "Not yet dated", None),
            (date(2024, 7, 4), None, None),
        ],
        "zone_lookup": [
            (1, "North", "Airfield, Gate 1", "Airport"),
            (2, "North", None, "airport"),
            (3, " South", 'Café "Quay"', None),
            (4, None, "No borough", "Core"),
            (5, "Unknown", "No shape", "Outer"),
            *(
                (zone, "South", f"Zone {zone}", "Outer")
                for zone in (6, 7, 8, 9, 10, 11, 263)
            ),
            (264, None, None, None),
        ],
        "zone_shapes": _make_edge_case_shapes(),
    }


def make_constant_tables() -> dict[str, list]:
    """Build tables with constant measures and one service, zone, weekday, hour and weather type."""
    mondays = [FIRST_HOUR + timedelta(weeks=week, hours=8) for week in range(31)]
    readings = [
        {"datetime": hour, "feelslike": 60.1, "precip": 0.1} for hour in mondays
    ]
    readings[-1]["precip"] = None
    trips = [
        make_trip(pickup_datetime=hour, trip_miles=1.1, tolls=0.7) for hour in mondays
    ]
    return {
        "raw_trips": trips * 3,
        "hourly_weather": readings,
        "zone_lookup": [(1, "North", "Only zone", "Core")],
        "zone_shapes": [(1, 1, [[make_square(1e6, 2e5, 900)]])],
    }


def _make_edge_case_trips(rng: random.Random, hours: list[datetime]) -> list[dict]:
    zones = [1, 1, 1, 1, 2, 3, 4, 5, 6, 10, 20, 263]
    trips = []
    for _ in range(1500):
        miles = 0.2 + rng.lognormvariate(0.8, 0.8)
        zone = rng.choice(zones)
        seconds = int(100 + miles * rng.uniform(120, 400))
        pay = round(
            3.1 + 1.4 * miles + seconds / 100 + (zone == 1) * 6 + rng.random(), 3
        )
        trips.append(
            make_trip(
                hvfhs_license_num=rng.choice(["HV0003", "HV0003", "HV0005"]),
                pickup_datetime=rng.choice(hours)
                + timedelta(seconds=rng.randrange(3600)),
                pulocationid=zone,
                dolocationid=rng.choice([*zones, 265, None]),
                trip_miles=miles,
                trip_time=seconds,
                tips=rng.choice([0.0, round(rng.expovariate(0.4), 2)]),
                driver_pay=pay,
                base_passenger_fare=rng.choice(
                    [pay * 1.3 + rng.random(), *NULL_AND_NON_FINITE]
                ),
                tolls=0.1,
                bcf=rng.uniform(-1, 1),
            )
        )
    last_valid_pickup = datetime(2023, 11, 30, 23, 59, 59, 999999)
    edge_cases = {
        "hvfhs_license_num": [None, "", "hv0003", "HV0003 ", "HV0004"],
        "pickup_datetime": [
            None,
            FIRST_HOUR,
            FIRST_HOUR - timedelta(microseconds=1),
            last_valid_pickup,
            datetime(2023, 12, 1),
            datetime(2023, 11, 5, 1, 30),
            datetime(2024, 3, 10, 2, 30),
            datetime(2022, 6, 1),
            datetime(1969, 12, 31, 23, 59),
        ],
        "pulocationid": [None, -1, 0, 264, 2**40],
        "trip_miles": [*NULL_AND_NON_FINITE, 0.15, -1.0, 400.0],
        "trip_time": [None, 60, 61, 0, -40, 90_000],
        "tips": [*NULL_AND_NON_FINITE, -0.01, -30.0, 0.005, 500.0],
        "driver_pay": [*NULL_AND_NON_FINITE, 3.0, -3.505, 900.0],
    }
    trips += [
        make_trip(**{column: value})
        for column, values in edge_cases.items()
        for value in values
    ]
    trips += [
        {},
        *[trips[0]] * 60,
        make_trip(pulocationid=7, pickup_datetime=hours[-10]),
    ]
    rng.shuffle(trips)
    return trips


def _make_edge_case_weather(rng: random.Random, hours: list[datetime]) -> list[dict]:
    precip_types = [None] * 6 + [
        "rain",
        "rain",
        "None",
        " rain",
        "rain,snow",
        "",
        'a="b"\nc',
    ]
    readings = [
        {
            "datetime": hour,
            "feelslike": round(rng.uniform(-15, 95), 1),
            "precip": rng.choice([0.0, 0.0, round(rng.random(), 3)]),
            "preciptype": rng.choice(precip_types),
        }
        for hour in hours + hours[::25]
        if hour not in hours[3::20]
    ]
    for reading, value in zip(readings[10::9], NULL_AND_NON_FINITE * 2):
        reading[rng.choice(["feelslike", "precip"])] = value
    unaligned_reading = {
        "datetime": hours[3] + timedelta(microseconds=5),
        "feelslike": 50.0,
        "precip": 0.0,
    }
    unseen_type_reading = {
        "datetime": hours[-8],
        "feelslike": 20.0,
        "precip": 0.3,
        "preciptype": "snow",
    }
    return [*readings, *readings[40:43], unaligned_reading, unseen_type_reading]


def _make_edge_case_shapes() -> list[tuple]:
    x, y = 1e6, 2e5
    exterior = make_square(x, y, 4000)
    hole = make_square(x + 300, y + 300, 900)
    return [
        (20, 1, [[make_square(x + 9000, y, 500)]]),
        (3, 1, [[exterior, hole], [make_square(x - 7000, y, 1500)[::-1]]]),
        (4, 2, [[exterior[:-1]]]),
        (5, 3, None),
        (6, 4, []),
        (7, 6, [[exterior, []], []]),
        (8, 7, [[exterior, None], None]),
        (9, 8, [[[*exterior, None, [x], [x, None], [math.nan, y], [x, math.inf]]]]),
        (10, 9, [[exterior, exterior[::-1]]]),
        (11, 10, [[[[*vertex, 5.0] for vertex in hole]]]),
        (12, 263, [[[[x, y], [x + 10, y], [x, y]]]]),
        (13, 300, [[exterior]]),
    ]


def _to_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
