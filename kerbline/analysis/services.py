"""Distribution of hourly earnings by service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.logic import first_match
from kerbline.operators.cleaning import scope_rules
from kerbline.operators.derive import with_log_scale, with_service_name
from kerbline.operators.joins import join_group_stats
from kerbline.operators.quantiles import (
    compute_grouped_quantiles,
    sum_weights_by_value,
    approx_quantiles,
    to_weighted_values,
)
from kerbline.study import DEFAULT_STUDY, Study

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
_HOURLY_EARNINGS_COLUMN = "earnings_per_hour"
_SERVICE_KEYS = ["hvfhs_license_num"]


def compute_box_plot_stats(
    trips: DataFrame, study: Study = DEFAULT_STUDY, rank_error: float = 0.0
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of ln(1 + hourly earnings) per service.

    Whiskers extend to the most extreme values within the IQR fences. A non-zero ``rank_error``
    makes the quartiles approximate; the other statistics are computed exactly from them.
    """
    value_counts = _count_log_hourly_values(trips, study)
    if rank_error:
        quartiles = _compute_approx_box_stats(trips, study, rank_error)
    else:
        quartiles = compute_grouped_quantiles(
            value_counts, _SERVICE_KEYS, QUARTILES, few_groups=True
        )

    value = F.col("value")
    side = _outlier_side(F.col("value"))
    inlier_value = F.when(side.isNull(), value)

    def count_outliers(side_name: str) -> Column:
        return F.sum(F.when(side == side_name, F.col("rows")).otherwise(0)).alias(
            f"outliers_{side_name}"
        )

    grouped = (
        join_group_stats(
            value_counts, F.broadcast(quartiles.drop("rows")), _SERVICE_KEYS
        )
        .transform(with_service_name, study)
        .groupBy("service_name")
    )
    return grouped.agg(
        F.sum("rows").alias("trip_count"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.least(F.min(inlier_value), F.max("q1")).alias("whisker_low"),
        F.greatest(F.max(inlier_value), F.max("q3")).alias("whisker_high"),
        count_outliers("low"),
        count_outliers("high"),
    )


def find_box_plot_outliers(trips: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return trips outside their service's whiskers, with ``side`` set to low or high."""
    quartiles = compute_grouped_quantiles(
        _count_log_hourly_values(trips, study),
        _SERVICE_KEYS,
        QUARTILES,
        few_groups=True,
    )
    return (
        join_group_stats(
            with_log_scale(trips, _HOURLY_EARNINGS_COLUMN),
            F.broadcast(quartiles),
            _SERVICE_KEYS,
        )
        .withColumn("side", _outlier_side(F.col("log_earnings_per_hour")))
        .dropna(subset="side")
        .drop("rows", *QUARTILES)
        .transform(with_service_name, study)
    )


def compare_services_by_zone(
    trips: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each service's trip count and p10 and median hourly earnings per zone.

    ``median_ratio`` is the median of the study's first service divided by that of its second.
    """
    group_cols = ["pulocationid", *_SERVICE_KEYS]
    probabilities = {"p10": 0.1, "median": 0.5}
    rules = scope_rules(study)
    values = to_weighted_values(
        trips.filter(rules["zone"] & rules["service"]),
        _HOURLY_EARNINGS_COLUMN,
        group_cols,
    )
    quantiles = compute_grouped_quantiles(
        values, group_cols, probabilities, few_groups=True
    )

    def service_metric(code: str, metric_col: str) -> Column:
        return F.max(F.when(F.col("hvfhs_license_num") == code, F.col(metric_col)))

    service_names = {code: name.lower() for code, name in study.services.items()}
    count_aggs = [
        F.zeroifnull(service_metric(code, "rows")).alias(f"{service_names[code]}_trips")
        for code in service_names
    ]
    quantile_aggs = [
        service_metric(code, quantile_col).alias(
            f"{service_names[code]}_{quantile_col}"
        )
        for quantile_col in probabilities
        for code in service_names
    ]
    first_median, second_median, *_ = (
        service_metric(code, "median") for code in service_names
    )
    median_ratio = F.try_divide(first_median, second_median).alias("median_ratio")
    return quantiles.groupBy("pulocationid").agg(
        *count_aggs, *quantile_aggs, median_ratio
    )


def _count_log_hourly_values(trips: DataFrame, study: Study) -> DataFrame:
    """Return value counts of log hourly earnings per service.

    Only the study's services are included, which bounds the size of the broadcast quartile table.
    """
    values = to_weighted_values(
        with_service_name(trips, study), _HOURLY_EARNINGS_COLUMN, _SERVICE_KEYS
    )
    return sum_weights_by_value(values).withColumn("value", F.log1p("value"))


def _compute_approx_box_stats(
    trips: DataFrame, study: Study, rank_error: float
) -> DataFrame:
    """Approximate the log-scale quartiles. ``log1p`` is monotonic, so it is applied afterwards."""
    raw_quartiles = approx_quantiles(
        F.col(_HOURLY_EARNINGS_COLUMN), list(QUARTILES.values()), rank_error
    )
    log_quartiles = (
        F.log1p(raw_quartiles[index]).alias(name)
        for index, name in enumerate(QUARTILES)
    )
    return with_service_name(trips, study).groupBy(*_SERVICE_KEYS).agg(*log_quartiles)


def _outlier_side(value: Column) -> Column:
    """Return ``low`` or ``high`` for a value outside the IQR fences, otherwise null."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return first_match({"low": value < q1 - margin, "high": value > q3 + margin})
