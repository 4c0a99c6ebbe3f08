"""Running totals over a whole table, by built-in functions and with no step that sees all rows."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from kerbline.functions.constants import array_literal
from kerbline.llm.runtime import (
    with_stable_row_id,
    get_shuffle_partitions,
    temp_column_name,
)

# Ranges are hashed to tasks, so that several to a task even out the load.
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16


def with_prefix_sums(
    rows: DataFrame,
    key: Column,
    amounts: Mapping[str, Column],
    ties: Sequence[str] = (),
) -> tuple[DataFrame, dict[str, int]]:
    """Add, under each name, the sum of an integer amount over all earlier rows; and give totals.

    Rows are in the order of ``key`` and then of ``ties``, all integers with nulls first. They are
    cut into ranges of about equal row count. One total per range is collected, and each range
    then counts on from the total of those before it. The cuts have no effect on the sums. The rows
    are read several times, so they must be the same each time.
    """
    part = temp_column_name()
    order = [key, *map(F.col, ties)]
    parts = _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    parted = with_range_id(rows, part, order, parts)
    sums = (F.sum(amount).alias(name) for name, amount in amounts.items())
    found = {row[part]: row for row in parted.groupBy(part).agg(*sums).collect()}

    earlier = (
        Window.partitionBy(part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns, totals = {}, {}
    for name, amount in amounts.items():
        per_part = (found[at][name] if at in found else 0 for at in range(parts))
        *before, totals[name] = accumulate(per_part, initial=0)
        within = F.coalesce(F.sum(amount).over(earlier), F.lit(0))
        columns[name] = (
            F.get(array_literal(before, "array<bigint>"), F.col(part)) + within
        )
    return parted.withColumns(columns).drop(part), totals


def with_range_id(
    rows: DataFrame, name: str, order: Sequence[Column], parts: int
) -> DataFrame:
    """Add the number, from 0, of each row's range among at most ``parts`` about equally full ones.

    The cuts are constants of the plan, so a task that is run again gets the same rows. Rows that
    tie in every column of ``order`` and fill more than a range are numbered, and cut by that.
    """
    share = min(parts * _SAMPLES_PER_RANGE / max(rows.count(), 1), 1.0)
    place = F.array(*(column.cast("long") for column in order))
    number = temp_column_name()
    cuts = _sample_range_boundaries(rows, place, share, parts)
    if any(one == other for one, other in pairwise(cuts)):
        rows = with_stable_row_id(rows, number)
        place = F.array_append(place, F.col(number))
        cuts = _sample_range_boundaries(rows, place, share, parts)
    return rows.withColumn(name, _count_boundaries_below(place, cuts)).drop(number)


def _sample_range_boundaries(
    rows: DataFrame, place: Column, share: float, parts: int
) -> list[Row]:
    """Places that part the rows about evenly, from a sample whose size follows the parts alone."""
    drawn = rows.select(place.alias("place")).sample(share, seed=0).collect()
    drawn.sort(key=lambda row: [(value is not None, value) for value in row.place])
    step = len(drawn) // parts + 1
    return drawn[step - 1 :: step]


def _count_boundaries_below(place: Column, cuts: Sequence[Row]) -> Column:
    """How many of the sorted cuts lie below the place, by binary search."""
    table = array_literal([cut.place for cut in cuts], "array<array<bigint>>")
    steps = array_literal(
        [2**power for power in reversed(range(len(cuts).bit_length()))], "array<int>"
    )

    def advance(passed: Column, step: Column) -> Column:
        return F.when(F.get(table, passed + step - 1) < place, passed + step).otherwise(
            passed
        )

    return F.aggregate(steps, F.lit(0), advance)
