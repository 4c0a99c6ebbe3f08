"""Preprocessing job that builds the curated table from raw trips, weather and holidays.

The job makes nine passes over the trip data: one counts category levels and rows per cleaning
stage, one materialises the six measure columns, six fit the outlier bounds on that projection,
and the last writes the table.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.concurrency import run_concurrently
from kerbline.functions.logic import all_of
from kerbline.functions.vectors import one_hot_index
from kerbline.operators import cleaning, outliers
from kerbline.operators.derive import with_earnings, with_time_parts
from kerbline.operators.encoding import TRIP_CATEGORIES, count_levels
from kerbline.operators.fitted import Encoding
from kerbline.operators.holidays import with_holiday_flag
from kerbline.operators.joins import observe_size
from kerbline.operators.outliers import (
    DEFAULT_RANK_ERROR,
    TRIMMED_COLUMNS,
    OutlierFilter,
)
from kerbline.operators.reuse import get_observed_metric, set_aside
from kerbline.operators.scaling import ScalerStats
from kerbline.operators.weather import (
    WEATHER_MEASURES,
    fit_weather_encoding,
    join_weather,
    profile_export,
    clean_weather_for_period,
)
from kerbline.schemas import CURATED_TRIPS, CURATED_WITH_PARTITIONS, VECTOR
from kerbline.sources.curated import CuratedTable
from kerbline.sources.folder import DataFolder
from kerbline.sources.reports import ReportMetrics, save_report
from kerbline.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

STANDARDISED_COLUMNS = ("trip_miles", "trip_time")


@dataclass(frozen=True)
class CurationParams:
    """Parameters fitted during preprocessing and saved in the curated table's manifest."""

    trim: OutlierFilter
    trips: Encoding
    weather: Encoding
    rows_by_stage: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of_table(cls, table: CuratedTable) -> CurationParams:
        saved = table.manifest()["curation"]
        encodings = (Encoding.from_dict(saved[name]) for name in ("trips", "weather"))
        return cls(
            OutlierFilter.from_dict(saved["trim"]), *encodings, saved["rows_by_stage"]
        )


def fit_curation(
    raw_trips: DataFrame,
    weather: DataFrame,
    study: Study = DEFAULT_STUDY,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> CurationParams:
    """Fit the category levels, outlier bounds and scaler statistics.

    The result depends on which rows each is fitted on. Levels are ranked over all in-scope trips,
    including implausible ones. Distance and duration scalers are fitted after outlier filtering on
    the four raw measures, but before outlier filtering on the two earnings columns.
    """
    (outlier_filter, scales), (levels, rows_by_stage), weather_encoding = (
        run_concurrently(
            raw_trips.sparkSession,
            lambda: _fit_measures(
                cleaning.filter_valid_trips(raw_trips, study), rank_error
            ),
            lambda: _count_levels_and_stages(raw_trips, study),
            lambda: fit_weather_encoding(weather),
        )
    )
    return CurationParams(
        outlier_filter, Encoding(scales, levels), weather_encoding, rows_by_stage
    )


def curate(
    raw_trips: DataFrame,
    weather: DataFrame,
    holidays: DataFrame,
    params: CurationParams,
    study: Study = DEFAULT_STUDY,
    observations: dict[str, Observation] | None = None,
    weather_bytes: int | None = None,
) -> DataFrame:
    """Transform raw trips into curated rows in a single scan with no shuffle.

    If ``observations`` is given, the same scan records the row counts after outlier filtering
    (``survivors``) and in the output (``curated``).
    """

    def observe_row_count(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.observe(observations[name], F.count("*").alias("rows"))
            if observations
            else rows
        )

    return (
        cleaning.filter_valid_trips(raw_trips, study)
        .transform(with_earnings)
        .transform(params.trim.apply)
        .transform(observe_row_count, "survivors")
        .transform(with_time_parts)
        .transform(join_weather, weather, weather_bytes=weather_bytes)
        .transform(with_holiday_flag, holidays, study.period)
        .transform(observe_row_count, "curated")
        .transform(in_curated_layout, params.trips, params.weather)
    )


def in_curated_layout(rows: DataFrame, *encodings: Encoding) -> DataFrame:
    """Encode trips enriched with weather and a holiday flag, and project to the curated schema."""
    rows = rows.withColumn("has_weather", all_of(map(F.isnotnull, WEATHER_MEASURES)))
    # The partitioned write needs this order. Sort before encoding, as vectors make rows much wider.
    rows = rows.sortWithinPartitions("year", "month", "has_weather")
    for encoding in encodings:
        rows = encoding.apply(rows)
    return rows.select(
        *(F.col(field.name).cast(field.dataType) for field in CURATED_WITH_PARTITIONS)
    )


def preprocess(
    inputs: DataFolder,
    table: CuratedTable,
    study: Study = DEFAULT_STUDY,
    rank_error: float = DEFAULT_RANK_ERROR,
) -> ReportMetrics:
    """Write the curated table, save a report alongside it and return the report's metrics."""
    raw_trips = inputs.trips()
    raw_weather = inputs.weather()
    holidays = inputs.holidays()
    weather = clean_weather_for_period(raw_weather, study.period)
    observed_weather, size_observation = observe_size(weather)
    params, weather_metrics, holiday_count = run_concurrently(
        inputs.spark,
        lambda: fit_curation(raw_trips, observed_weather, study, rank_error),
        lambda: profile_export(raw_weather),
        holidays.count,
    )
    observations = {"survivors": Observation(), "curated": Observation()}
    trips = inputs.trips(study.period)
    curated = curate(
        trips,
        weather,
        holidays,
        params,
        study,
        observations,
        get_observed_metric(size_observation, "bytes"),
    )
    table.write(curated, study.period.months)

    inlier_count, curated_count = (
        get_observed_metric(obs, "rows") or 0 for obs in observations.values()
    )
    metrics = (
        _build_trip_metrics(raw_trips, params, inlier_count, curated_count)
        | weather_metrics
    )
    metrics["public_holidays"] = {
        "rows": holiday_count,
        "columns": len(holidays.columns),
    }
    tables = {
        "raw_trips": raw_trips,
        "hourly_weather": raw_weather,
        "public_holidays": holidays,
    }
    schemas = {name: df.schema for name, df in tables.items()} | {
        "curated": CURATED_TRIPS
    }
    schema_strings = {name: schema.simpleString() for name, schema in schemas.items()}
    save_report(inputs.spark, table.folder, metrics, schemas=schema_strings)

    settings = build_manifest_settings(inputs, study, rank_error)
    table.finish(study.period.months, settings=settings, curation=asdict(params))
    return metrics


def build_manifest_settings(
    inputs: DataFolder, study: Study, rank_error: float
) -> dict:
    """Return the input path and settings to record in the curated table's manifest."""
    return {"inputs": inputs.path, "study": repr(study), "rank_error": rank_error}


def decode_one_hot_vectors(curated: DataFrame) -> DataFrame:
    """Replace each one-hot ``<prefix>_vec`` column with the ``<prefix>_index`` it encodes."""
    vector_columns = [
        field.name for field in curated.schema if field.dataType == VECTOR
    ]
    decoded = curated.withColumns(
        {name: one_hot_index(name) for name in vector_columns}
    )
    return decoded.withColumnsRenamed(
        {name: name.replace("_vec", "_index") for name in vector_columns}
    )


def _fit_measures(
    valid_trips: DataFrame, rank_error: float
) -> tuple[OutlierFilter, dict[str, ScalerStats]]:
    with set_aside(with_earnings(valid_trips).select(*TRIMMED_COLUMNS)) as measures:
        measure_bounds = outliers.fit_bounds_sequentially(
            measures, cleaning.TRIP_MEASURES, rank_error
        )
        inliers = outliers.filter_within_bounds(measures, measure_bounds)
        earnings_bounds, scales = outliers.fit_bounds_and_scales(
            inliers, "earnings", STANDARDISED_COLUMNS, rank_error
        )
        hourly_bounds = outliers.fit_bounds(
            inliers.filter(earnings_bounds.admits()), "earnings_per_hour", rank_error
        )
    return OutlierFilter((*measure_bounds, earnings_bounds, hourly_bounds)), scales


def _count_levels_and_stages(
    raw_trips: DataFrame, study: Study
) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Return the category levels and the row count after each cleaning stage.

    The number of stages a row passes is counted as an extra category, so one pass computes both.
    """
    stages = cleaning.cleaning_stages(study)
    in_scope = all_of(cleaning.scope_rules(study).values())
    pass_flags = (
        predicate.eqNullSafe(True).cast("int")
        for predicate in accumulate(stages.values(), and_)
    )
    categories = (F.when(in_scope, F.col(name)).alias(name) for name in TRIP_CATEGORIES)
    df = with_time_parts(raw_trips).select(
        *categories, sum(pass_flags).alias("stages_passed")
    )
    counts = count_levels(df, df.columns)
    rows_by_stages_passed = {
        int(passed): count for passed, count in counts.pop("stages_passed").items()
    }
    rows_by_stage = {
        stage: sum(
            count
            for passed, count in rows_by_stages_passed.items()
            if passed > stage_no
        )
        for stage_no, stage in enumerate(stages)
    }
    return {name: list(levels) for name, levels in counts.items()}, rows_by_stage


def _build_trip_metrics(
    raw_trips: DataFrame, params: CurationParams, inlier_count: int, curated_count: int
) -> dict:
    rows_by_stage = params.rows_by_stage
    projected = cleaning.drop_unused_columns(raw_trips)
    shapes = {
        stage: (row_count, len(projected.columns))
        for stage, row_count in rows_by_stage.items()
    }
    shapes["raw"] = (rows_by_stage["raw"], len(raw_trips.columns))
    shapes["survivors"] = (inlier_count, len(with_earnings(projected).columns))
    shapes["curated"] = (curated_count, len(CURATED_TRIPS))
    retention_rate = (
        inlier_count / rows_by_stage["raw"] if rows_by_stage["raw"] else None
    )
    log.info(
        "rows and columns by stage: %s; share of trips kept: %s", shapes, retention_rate
    )

    report_keys = {stage: f"after_{stage}" for stage in rows_by_stage}
    report_keys |= {"raw": "raw_trips", "plausible": "valid"}
    metrics = {
        report_keys.get(stage, stage): {"rows": row_count, "columns": column_count}
        for stage, (row_count, column_count) in shapes.items()
    }
    metrics["survivors"]["share_kept"] = retention_rate
    return metrics | replace(params.trim, rows_left=inlier_count).figures()
