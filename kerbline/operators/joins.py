"""Join helpers."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.functions.logic import all_of

log = logging.getLogger(__name__)

BROADCAST_LIMIT_SETTING = "spark.kerbline.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def observe_size(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that reports its size as ``bytes`` after a full scan."""
    observation = Observation()
    return df.observe(observation, _json_size_bytes().alias("bytes")), observation


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the limit.

    Size is measured as JSON because Spark's estimate uses compressed file sizes and can be far too
    low for repetitive data. Larger tables get a sort-merge join hint, so the join can spill to disk
    and adaptive query execution can split skewed partitions. Pass ``size_bytes`` from
    ``observe_size`` to avoid an extra scan.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if size_bytes is None:
        ((size_bytes,),) = df.agg(_json_size_bytes()).collect()
    if (size_bytes or 0) <= limit:
        return F.broadcast(df)
    log.info(
        "a side table of %d bytes is too large to broadcast and will be shuffled",
        size_bytes,
    )
    return df.hint("merge")


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join per-group statistics back to ``df``. The join is null-safe, matching ``groupBy``."""
    key_aliases = {name: f"_group_{name}" for name in group_cols}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    )
    return df.join(stats_df.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )


def _json_size_bytes() -> Column:
    return F.sum(F.octet_length(F.to_json(F.struct("*"))))
