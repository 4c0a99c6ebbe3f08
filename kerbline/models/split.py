"""Time-based train/test splits that hold out a later month.

A random split would put trips from the same hours in both sets, overstating model performance on
an unseen month.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.logic import first_match
from kerbline.study import DEFAULT_STUDY, Month, Period, Study, in_months


class TrainTestSplit(NamedTuple):
    train: DataFrame
    test: DataFrame


def split_by_month(
    df: DataFrame, train_months: Sequence[Month], test_month: Month
) -> TrainTestSplit:
    """Split on ``year`` and ``month``, allowing partition pruning on tables partitioned by month."""
    return TrainTestSplit(
        *map(df.where, _build_split_conditions(train_months, test_month).values())
    )


def summarise_split(
    trips: DataFrame, train_months: Sequence[Month], test_month: Month
) -> DataFrame:
    """Return the trip count and pickup range of the train, test and unused rows in one scan."""
    conditions = _build_split_conditions(train_months, test_month)
    stats_df = trips.groupBy(
        first_match(conditions, otherwise="unused").alias("split_name")
    ).agg(
        F.count("*").alias("trip_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    split_names_df = trips.sparkSession.tvf.explode(
        F.lit([*conditions, "unused"])
    ).toDF("split_name")
    return split_names_df.join(stats_df, "split_name", "left").fillna({"trip_count": 0})


def split_by_pickup(df: DataFrame, study: Study = DEFAULT_STUDY) -> TrainTestSplit:
    """Split on the pickup time into a study's training months and its held-out month."""
    return read_split(
        lambda period: df.filter(period.contains("pickup_datetime")), study
    )


def read_split(
    read_period: Callable[[Period], DataFrame], study: Study = DEFAULT_STUDY
) -> TrainTestSplit:
    """Read the train and test periods separately, so each scans only the files it needs."""
    return TrainTestSplit(read_period(study.training), read_period(study.holdout))


def _build_split_conditions(
    train_months: Sequence[Month], test_month: Month
) -> dict[str, Column]:
    if test_month in train_months:
        raise ValueError(f"the test month {test_month} is one of the training months")
    is_test = in_months([test_month])
    return {"train": in_months(train_months) & ~is_test, "test": is_test}
