"""Quarantine rejected trips for inspection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.cleaning import with_rule_violations
from kerbline.sources.results import ResultFolder
from kerbline.study import DEFAULT_STUDY, Study


def quarantine(
    raw_trips: DataFrame, results: ResultFolder, study: Study = DEFAULT_STUDY
) -> tuple[DataFrame, DataFrame]:
    """Write each full row to the ``verdict=accepted`` or ``verdict=rejected`` partition in one pass.

    Returns both partitions, read back from storage. Rejected rows include ``reason`` and
    ``rules_broken``.
    """
    verdict = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    checked = with_rule_violations(raw_trips, study).withColumn("verdict", verdict)
    stored = results.save("checked_trips", checked, partition_by="verdict")
    accepted = stored.filter(F.col("verdict") == "accepted").select(raw_trips.columns)
    return accepted, stored.filter(F.col("verdict") == "rejected").drop("verdict")
