"""Readers for the tables in a study's input folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline import schemas
from kerbline.sources import side_files, storage
from kerbline.sources.trips import read_trips, stream_files, stream_trips
from kerbline.study import Period

# Read quoted text verbatim so that CSV and Parquet yield the same categories. Line breaks are
# preserved, and the null marker never occurs in the data, so only unquoted empty fields are null.
_VERBATIM_CSV_OPTIONS = {"multiLine": True, "nullValue": "\0"}


@dataclass(frozen=True)
class DataFolder:
    """Folder of named input tables, each stored as a file or a folder of files.

    * ``raw_trips.parquet``
    * ``hourly_weather.parquet`` or ``hourly_weather.csv``
    * ``public_holidays.parquet`` or ``public_holidays.csv``
    * ``zone_lookup.parquet`` or ``zone_lookup.csv``
    * ``zone_shapes.parquet`` or ``zone_shapes.geojsonl``
    * ``side_files.parquet``, containing unparsed reference data files

    Parquet takes precedence when a table exists in both formats.
    """

    spark: SparkSession
    path: str

    @property
    def trips_path(self) -> str:
        return f"{self.path}/raw_trips.parquet"

    def trips(self, period: Period | None = None) -> DataFrame:
        """Read all trips, or only those picked up in ``period`` using file pruning."""
        return read_trips(self.spark, self.trips_path, period=period)

    def trip_stream(self, files_per_batch: int | None = None) -> DataFrame:
        return stream_trips(self.spark, self.trips_path, files_per_batch)

    def weather_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and newly arriving Parquet weather files."""
        path = f"{self.path}/hourly_weather.parquet"
        return stream_files(self.spark, path, schemas.HOURLY_WEATHER, files_per_batch)

    def weather(self) -> DataFrame:
        """Read hourly weather. CSVs may add or reorder columns, but must share the same header."""
        if path := self._text_form("hourly_weather", "csv"):
            schema = side_files.read_header_schema(
                self.spark, path, schemas.HOURLY_WEATHER
            )
            weather_df = side_files.read_weather_csv(
                self.spark, path, schema, enforceSchema=False, **_VERBATIM_CSV_OPTIONS
            )
            return weather_df.drop("file_name")
        return self.parquet("hourly_weather", schemas.HOURLY_WEATHER)

    def holidays(self) -> DataFrame:
        if path := self._text_form("public_holidays", "csv"):
            calendar_paths = storage.glob_paths(self.spark, f"{path}/*") or [path]
            return side_files.read_holiday_csvs(self.spark, calendar_paths)
        return self.parquet("public_holidays", schemas.PUBLIC_HOLIDAYS)

    def zone_lookup(self) -> DataFrame:
        if path := self._text_form("zone_lookup", "csv"):
            return side_files.read_zone_lookup_csv(self.spark, path)
        return self.parquet("zone_lookup", schemas.ZONE_LOOKUP)

    def zone_shapes(self) -> DataFrame:
        if path := self._text_form("zone_shapes", "geojsonl"):
            return side_files.read_zone_features(self.spark, path).select(
                schemas.ZONE_SHAPES.names
            )
        return self.parquet("zone_shapes", schemas.ZONE_SHAPES)

    def delivered_files(self) -> DataFrame:
        return self.parquet("side_files", schemas.SIDE_FILES)

    def parquet(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table by name, inferring the schema if none is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.path}/{name}.parquet")

    def _text_form(self, name: str, extension: str) -> str | None:
        path = f"{self.path}/{name}.{extension}"
        has_parquet = storage.exists(self.spark, f"{self.path}/{name}.parquet")
        return path if not has_parquet and storage.exists(self.spark, path) else None
