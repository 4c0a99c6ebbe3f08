"""Readers for weather, holiday and zone files in their source formats.

Empty, missing or malformed CSV fields are read as null, and the row is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from kerbline import schemas

# RFC 4180 quoting, plus the date and timestamp formats used in the exports.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "enableDateTimeParsingFallback": False,
}

# Placeholder for a missing name in the zone lookup.
NOT_AVAILABLE = "N/A"

_NUMBER_PATTERN = r"^\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Inf(inity)?)|NaN)\s*$"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``file_text`` to ``folder/file_name=<name>/``.

    Files are written on the executors. Spark escapes the names, which prevents path traversal.
    """
    files_df.select("file_name", "file_text").write.partitionBy("file_name").text(
        folder
    )


def read_header_schema(
    spark: SparkSession, path: str, known_schema: StructType
) -> StructType:
    """Build a schema from a CSV header, using ``known_schema`` types and defaulting to string."""
    column_types = {field.name: field.dataType for field in known_schema}
    column_names = spark.read.options(**CSV_DIALECT).csv(path).columns
    return schemas.build_schema(
        **{
            name: column_types.get(name.lower(), schemas.STRING)
            for name in column_names
        }
    )


def read_weather_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = schemas.HOURLY_WEATHER,
    **options: object,
) -> DataFrame:
    """Read a weather export, or a folder of them, with ``file_name`` as the first column.

    With ``schema=None``, column names come from the header and types are inferred in an extra pass.
    ``options`` are passed to Spark's CSV reader.
    """
    if schema is None:
        inferred_schema = (
            spark.read.options(**CSV_DIALECT | options)
            .csv(path, inferSchema=True)
            .schema
        )
        # Schema inference treats local timestamps as instants in the session time zone.
        column_types = {field.name: field.dataType for field in inferred_schema}
        timestamp_cols = (
            name for name, dtype in column_types.items() if dtype == TimestampType()
        )
        schema = schemas.build_schema(
            **column_types | dict.fromkeys(timestamp_cols, schemas.TIMESTAMP_NTZ)
        )
    return _read_csv(spark, [path], schema, **options)


def read_holiday_csvs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union holiday calendars by column position, ignoring header names and keeping duplicates."""
    if not paths:
        raise ValueError("at least one holiday calendar is needed")
    return _read_csv(spark, list(paths), schemas.PUBLIC_HOLIDAYS).drop("file_name")


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup table, converting ``N/A`` to null and leaving other text unchanged."""
    lookup_df = _read_csv(spark, [path], schemas.ZONE_LOOKUP)
    key_col, *name_cols = schemas.ZONE_LOOKUP.names
    return lookup_df.select(
        key_col,
        *(F.nullif(name, F.lit(NOT_AVAILABLE)).alias(name) for name in name_cols),
    )


def read_zone_features(spark: SparkSession, path: str) -> DataFrame:
    """Read newline-delimited GeoJSON features into the zone shapes schema.

    A Polygon has one less nesting level than a MultiPolygon, so no fixed schema fits both.
    Coordinates are read as strings, then parsed according to ``geometry_type``. Other geometries
    get null polygons, and lines that are not a single JSON object are dropped. For duplicate keys,
    the last value is used.
    """
    # The parser ignores trailing content after a value; wrapping it in an array makes that an error.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    )
    feature_schema = "properties string, geometry string, _malformed string"
    lines = spark.read.text(path).filter(
        F.col("value").rlike(r"(?s)^\s*\{.*\}\s*$") & is_single_value
    )
    features = lines.select(
        F.inline(F.array(F.from_json("value", feature_schema, _STRICT_JSON_OPTIONS)))
    )
    features = features.filter(F.isnull("_malformed")).select(
        F.from_json("properties", "OBJECTID string, LocationID string").alias(
            "properties"
        ),
        F.from_json("geometry", "type string, coordinates string").alias("geometry"),
    )

    def parse_integer_property(name: str) -> Column:
        return F.col(f"properties.{name}").try_cast("decimal(38, 9)").try_cast("bigint")

    geometry_type = F.col("geometry.type")
    multipolygon = F.from_json("geometry.coordinates", schemas.POLYGONS)
    polygon = F.from_json("geometry.coordinates", schemas.POLYGONS.elementType)
    polygons = F.when(geometry_type == "MultiPolygon", multipolygon).when(
        (geometry_type == "Polygon") & polygon.isNotNull(), F.array(polygon)
    )
    return features.select(
        parse_integer_property("OBJECTID").alias("shape_id"),
        parse_integer_property("LocationID").alias("locationid"),
        geometry_type.alias("geometry_type"),
        polygons.alias("polygons"),
    )


def _read_csv(
    spark: SparkSession, paths: list[str], schema: StructType, **options: object
) -> DataFrame:
    """Read ``file_name`` and typed columns, working around two quirks of Spark's CSV reader.

    Like Java, it parses ``72F`` as a number, so doubles are read as strings and validated first.
    Without ``multiLine`` it also skips whitespace-only lines, so those are read separately.
    """
    fields = [field for field in schema if field.name != "file_name"]
    double_cols = [field.name for field in fields if field.dataType == schemas.DOUBLE]
    read_types = {
        f.name: schemas.STRING if f.name in double_cols else f.dataType for f in schema
    }
    df = spark.read.options(**CSV_DIALECT | options).csv(
        paths, schemas.build_schema(**read_types)
    )

    def parse_field(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if field.name in double_cols:
            value = F.when(value.rlike(_NUMBER_PATTERN), value).try_cast(field.dataType)
        return value.alias(field.name)

    df = df.select(_file_name(df), *map(parse_field, fields))
    if options.get("multiLine") or not fields:
        return df
    blank_lines = spark.read.text(paths).filter(
        F.col("value").rlike(r"^[\x00-\x20]+\z")
    )
    first_col = F.col("value").try_cast(fields[0].dataType).alias(fields[0].name)
    return df.unionByName(
        blank_lines.select(_file_name(blank_lines), first_col), allowMissingColumns=True
    )


def _file_name(df: DataFrame) -> Column:
    """Return the ``file_name`` partition column from ``unpack_files``, or the source file name."""
    if "file_name" in df.columns:
        return F.col("file_name")
    escaped = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped).alias("file_name")
