"""Incremental stores that load one month at a time without rereading earlier months."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbline import schemas
from kerbline.analysis import summaries
from kerbline.operators.derive import with_earnings
from kerbline.operators.fitted import Encoding, fit_encoding
from kerbline.operators.outliers import (
    DEFAULT_RANK_ERROR,
    TRIMMED_COLUMNS,
    OutlierFilter,
    fit_bounds_sequentially,
    filter_within_bounds,
)
from kerbline.operators.reuse import set_aside
from kerbline.sources import monthly, storage
from kerbline.sources.snapshots import SnapshotTable
from kerbline.study import Period, month_key

log = logging.getLogger(__name__)

STORED_TRIPS_SCHEMA = schemas.build_schema(
    hvfhs_license_num=schemas.STRING,
    pickup_datetime=schemas.TIMESTAMP_NTZ,
    pulocationid=schemas.LONG,
    year=schemas.INT,
    month=schemas.INT,
    trip_miles_standardised=schemas.DOUBLE,
    pulocation_index=schemas.INT,
    earnings=schemas.DOUBLE,
    earnings_per_hour=schemas.DOUBLE,
)

STORED_SUMS_SCHEMA = schemas.build_schema(
    pulocationid=schemas.LONG,
    hvfhs_license_num=schemas.STRING,
    trip_count=schemas.LONG,
    rated_trips=schemas.LONG,
    hourly_cents=schemas.DOUBLE,
    months=ArrayType(schemas.INT),
    last_pickup=schemas.TIMESTAMP_NTZ,
)


@dataclass(frozen=True)
class IncrementalTripStore:
    """Valid trips partitioned by month, using the initial load's outlier bounds and encoding.

    Refitting on every new month would change the meaning of the rows already stored, and would
    leak a held-out month into the training features.
    """

    spark: SparkSession
    folder: str

    def start(
        self,
        trips_df: DataFrame,
        period: Period,
        rank_error: float = DEFAULT_RANK_ERROR,
    ) -> None:
        """Fit and save outlier bounds, scaler and zone indices for a period, then load its trips."""
        history_df = with_earnings(trips_df.filter(period.contains("pickup_datetime")))
        with set_aside(
            history_df.select("pulocationid", *TRIMMED_COLUMNS)
        ) as metrics_df:
            outlier_filter = OutlierFilter(
                fit_bounds_sequentially(metrics_df, TRIMMED_COLUMNS, rank_error)
            )
            filtered_df = filter_within_bounds(metrics_df, outlier_filter.fences)
            encoding = fit_encoding(filtered_df, ["trip_miles"], ["pulocationid"])
        fitted_params = {"trim": asdict(outlier_filter), "encoding": asdict(encoding)}
        storage.write_json(self.spark, self._fitted_file, fitted_params)
        self.append(trips_df, period)

    def append(self, trips_df: DataFrame, period: Period) -> None:
        """Load a period's trips using the saved parameters, writing only its month partitions.

        Existing trips in the period are overwritten; trips on all other days are preserved.
        """
        fitted_params = storage.read_json(self.spark, self._fitted_file)
        if fitted_params is None:
            raise FileNotFoundError(f"the store at {self.folder} has not been started")

        filtered_df = OutlierFilter.from_dict(fitted_params["trim"]).apply(
            with_earnings(trips_df)
        )
        encoded_df = Encoding.from_dict(fitted_params["encoding"]).apply(filtered_df)
        columns = [
            name
            for name in STORED_TRIPS_SCHEMA.names
            if name not in monthly.MONTH_COLUMNS
        ]
        monthly.overwrite_trips_for_period(
            encoded_df.select(columns), self.folder, period
        )

    def read(self) -> DataFrame:
        return monthly.read_by_month(self.spark, self.folder, STORED_TRIPS_SCHEMA)

    @property
    def _fitted_file(self) -> str:
        return f"{self.folder}/_fitted.json"


class ZoneSummaryStore:
    """Demand and earnings per zone and service, stored as running totals updated by each batch."""

    KEYS = ("pulocationid", "hvfhs_license_num")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = SnapshotTable(spark, folder, STORED_SUMS_SCHEMA)

    def merged_deliveries(self) -> list[str]:
        return self._table.notes().get("deliveries", [])

    def merge(self, batch_id: str, trips_df: DataFrame) -> bool:
        """Merge a batch of valid trips, skipping it if ``batch_id`` has already been merged.

        The ID is committed atomically with the new totals, so a failure never leaves a batch
        partially applied and all batches can safely be replayed.
        """
        merged_ids = self.merged_deliveries()
        if batch_id in merged_ids:
            log.info("delivery %s is already merged", batch_id)
            return False
        by_key = monthly.with_month_columns(with_earnings(trips_df)).groupBy(*self.KEYS)
        totals_df = by_key.agg(
            *summaries.earnings_subtotal_aggs(),
            F.collect_set(month_key()).alias("months"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
        if merged_ids:
            combined_by_key = totals_df.unionByName(self._table.read()).groupBy(
                *self.KEYS
            )
            totals_df = combined_by_key.agg(
                *(F.sum(name).alias(name) for name in summaries.SUBTOTAL_COLUMNS),
                F.array_distinct(F.flatten(F.collect_list("months"))).alias("months"),
                F.max("last_pickup").alias("last_pickup"),
            )
        self._table.publish(totals_df, deliveries=[*merged_ids, batch_id])
        return True

    def read(self) -> DataFrame:
        mean = summaries.mean_from_subtotals(
            F.col("hourly_cents"), F.col("rated_trips")
        )
        month_count = F.size("months").alias("months_merged")
        return self._table.read().select(
            *self.KEYS, "trip_count", month_count, mean, "last_pickup"
        )
