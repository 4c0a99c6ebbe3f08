"""Schemas for the input tables and the curated table.

Timestamps are in local time without a time zone, and monetary amounts are in dollars.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
VECTOR = VectorUDT()
# Nested as polygon, ring, vertex, [x, y]. A polygon's first ring is its exterior; others are holes.
POLYGONS = ArrayType(ArrayType(ArrayType(ArrayType(DOUBLE))))


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schema of the published monthly trip files.
RAW_TRIPS = build_schema(
    hvfhs_license_num=STRING,
    dispatching_base_num=STRING,
    originating_base_num=STRING,
    request_datetime=TIMESTAMP_NTZ,
    on_scene_datetime=TIMESTAMP_NTZ,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    pulocationid=LONG,
    dolocationid=LONG,
    trip_miles=DOUBLE,
    trip_time=LONG,
    base_passenger_fare=DOUBLE,
    tolls=DOUBLE,
    bcf=DOUBLE,
    sales_tax=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    tips=DOUBLE,
    driver_pay=DOUBLE,
    shared_request_flag=STRING,
    shared_match_flag=STRING,
    access_a_ride_flag=STRING,
    wav_request_flag=STRING,
    wav_match_flag=STRING,
)

HOURLY_WEATHER = build_schema(
    datetime=TIMESTAMP_NTZ,
    temperature=DOUBLE,
    feelslike=DOUBLE,
    humidity=DOUBLE,
    precip=DOUBLE,
    preciptype=STRING,
    windspeed=DOUBLE,
    windgust=DOUBLE,
    cloudcover=DOUBLE,
    conditions=STRING,
    stations=STRING,
)

PUBLIC_HOLIDAYS = build_schema(
    holiday_date=DATE, holiday_name=STRING, weekday_name=STRING
)

ZONE_LOOKUP = build_schema(
    locationid=LONG, borough=STRING, zone_name=STRING, service_zone=STRING
)

ZONE_SHAPES = build_schema(shape_id=LONG, locationid=LONG, polygons=POLYGONS)

SIDE_FILES = build_schema(file_name=STRING, file_text=STRING)

# Preprocessing output, consumed by analysis and modelling.
CURATED_TRIPS = build_schema(
    hvfhs_license_num=STRING,
    pulocationid=INT,
    trip_miles=DOUBLE,
    license_vec=VECTOR,
    day_of_week=INT,
    hour_of_day=INT,
    month=INT,
    day_vec=VECTOR,
    hour_vec=VECTOR,
    pulocation_vec=VECTOR,
    trip_miles_standardised=DOUBLE,
    trip_time_standardised=DOUBLE,
    earnings_per_hour=DOUBLE,
    earnings=DOUBLE,
    feelslike=DOUBLE,
    feelslike_standardised=DOUBLE,
    precip_standardised=DOUBLE,
    preciptype_vec=VECTOR,
    is_public_holiday=INT,
)

# The curated schema plus its partition-only columns. has_weather cannot be inferred from the
# z-scores, since those are also null when the weather readings have zero variance.
CURATED_WITH_PARTITIONS = StructType(
    [*CURATED_TRIPS, *build_schema(year=INT, has_weather=BOOLEAN)]
)
