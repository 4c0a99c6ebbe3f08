"""Partitioned archive of raw trips spanning any number of years."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.schemas import RAW_TRIPS
from kerbline.sources import monthly, storage
from kerbline.study import Period

_CORRECTIONS_DELIVERY = "corrections"


@dataclass(frozen=True)
class TripArchive:
    """Raw trips partitioned by pickup year, pickup month and delivery.

    Every operation is safe to retry after a failure. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def add(self, delivery: str, trips: DataFrame) -> bool:
        """Append a delivery to its month partitions, or return False if it was already ingested.

        Existing data is not read or rewritten. Rows with a null pickup time are dropped.
        """
        delivery_key = hashlib.sha256(delivery.encode()).hexdigest()[:24]
        marker_path = f"{self.folder}/_deliveries/{delivery_key}.json"
        if storage.read_json(self.spark, marker_path) is not None:
            return False
        delivery_df = monthly.with_month_columns(
            _with_delivery_column(trips, delivery_key)
        ).dropna(subset="pickup_datetime")
        monthly.overwrite_partitions(
            delivery_df, self.folder, (*monthly.MONTH_COLUMNS, "delivery")
        )
        storage.write_json(self.spark, marker_path, delivery)
        return True

    def correct(self, period: Period, trips: DataFrame) -> None:
        """Overwrite a period with the given trips that fall within it, even if there are none.

        Only overlapping months are rewritten, and their rows outside the period are preserved.
        """
        monthly.overwrite_trips_for_period(
            _with_delivery_column(trips, _CORRECTIONS_DELIVERY),
            self.folder,
            period,
            ["delivery"],
        )

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all trips, or only those in ``period`` using partition pruning."""
        months = period.months if period else None
        trips = monthly.read_by_month(self.spark, self.folder, RAW_TRIPS, months)
        return trips.filter(period.contains("pickup_datetime")) if period else trips


def _with_delivery_column(trips: DataFrame, delivery: str) -> DataFrame:
    return trips.select(RAW_TRIPS.names).withColumn("delivery", F.lit(delivery))
