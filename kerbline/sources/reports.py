"""Validation reports for jobs and queries, stored so they can be read without loading the data."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.constants import create_literal_df
from kerbline.sources import storage

log = logging.getLogger(__name__)

# Keyed by subject (such as a table or column), then by metric name.
ReportMetrics = Mapping[str, Mapping[str, float | None]]


def save_report(
    spark: SparkSession, folder: str | None, metrics: ReportMetrics, **details: object
) -> None:
    """Overwrite ``_report.json`` in ``folder``, or in a new scratch folder, and log its path."""
    folder = folder or storage.new_scratch_path(spark, "report")
    storage.claim_output_folder(spark, folder)
    storage.write_json(spark, _report_path(folder), {"figures": metrics, **details})
    log.info("saved %s", _report_path(folder))


def read_report(spark: SparkSession, folder: str) -> dict:
    """Read the report saved in a folder: its metrics (under ``figures``) and details."""
    report = storage.read_json(spark, _report_path(folder))
    if report is None:
        raise FileNotFoundError(f"there is no report in {folder}")
    return report


def read_report_metrics(spark: SparkSession, *folders: str) -> DataFrame:
    """Read each folder's report metrics as rows of ``subject``, ``measure`` and ``figure``."""
    rows = [
        {"subject": subject, "measure": metric_name, "figure": value}
        for folder in folders
        for subject, metrics in read_report(spark, folder)["figures"].items()
        for metric_name, value in metrics.items()
    ]
    return create_literal_df(
        spark, rows, "subject string, measure string, figure double"
    )


def _report_path(folder: str) -> str:
    return f"{folder}/_report.json"
