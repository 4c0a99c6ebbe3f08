"""Flag public holidays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import broadcast_if_small
from kerbline.study import Period


def with_holiday_flag(
    rows: DataFrame, holidays: DataFrame, period: Period | None = None
) -> DataFrame:
    """Add ``is_public_holiday``: 1 if ``pickup_date`` is a holiday, 0 if not, null if it is null.

    Null and duplicate holiday dates are ignored. If all rows are known to fall within ``period``,
    passing it bounds the holiday lookup, which is then broadcast without a size check.
    """
    dates_df = holidays.select("holiday_date").distinct()
    if period:
        dates_df = F.broadcast(dates_df.filter(period.contains("holiday_date")))
    else:
        dates_df = broadcast_if_small(dates_df)
    pickup_date = F.col("pickup_date")
    holiday_date = F.col("holiday_date")
    is_holiday = F.when(pickup_date.isNotNull(), holiday_date.isNotNull().cast("int"))
    flagged_df = rows.join(dates_df, pickup_date == holiday_date, "left").withColumn(
        "is_public_holiday", is_holiday
    )
    return flagged_df.drop("holiday_date")
