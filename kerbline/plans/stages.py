"""Run preprocessing, analysis and modelling in order as a resumable pipeline."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.analysis.maps import MapValue
from kerbline.operators.outliers import DEFAULT_RANK_ERROR
from kerbline.operators.profiling import get_table_shapes
from kerbline.plans.analyse import analyse
from kerbline.plans.modelling import ModelSettings, compare_models
from kerbline.plans.preprocess import preprocess, build_manifest_settings
from kerbline.sources import storage
from kerbline.sources.curated import CuratedTable
from kerbline.sources.folder import DataFolder
from kerbline.sources.reports import read_report_metrics
from kerbline.sources.results import ResultFolder
from kerbline.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

STAGES = ("preprocess", "analyse", "model")

# Output tables of the downstream stages, keyed by subfolder of the output folder.
DELIVERED_TABLES = {
    "analysis": ("earnings_map", "demand_map", "service_box", "hourly_chart"),
    "models": ("linear_predictions", "lasso_predictions", "actuals"),
}


def run_stages(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    stages: Collection[str] = STAGES,
    study: Study = DEFAULT_STUDY,
    rank_error: float = DEFAULT_RANK_ERROR,
    rerun: bool = False,
    map_values: Sequence[MapValue] = (),
    modelling: ModelSettings = ModelSettings(),
) -> list[str]:
    """Run the requested stages that are not up to date, and return the names of those that ran.

    Preprocessing is skipped if the curated table is complete and has the same settings. A
    downstream stage is skipped if it completed on the current version of the table with the same
    ``map_values`` or ``modelling`` settings. Downstream stages read trips only from that table and
    fail if it is not ready. ``rerun`` forces completed stages to run again, which is required when
    input files have changed.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    inputs = DataFolder(spark, input_folder)
    table = CuratedTable(spark, f"{output_folder}/curated")
    executed = []

    if "preprocess" in stages:
        settings = build_manifest_settings(inputs, study, rank_error)
        if rerun or not table.is_ready() or table.manifest()["settings"] != settings:
            preprocess(inputs, table, study, rank_error)
            executed.append("preprocess")

    downstream_stages = {
        "analyse": ("analysis", analyse, (inputs, study), tuple(map_values)),
        "model": ("models", compare_models, (), modelling),
    }
    for stage, (folder, job, job_args, stage_settings) in downstream_stages.items():
        if stage not in stages:
            continue
        fingerprint = {
            "table": table.manifest()["edition"],
            "settings": repr(stage_settings),
        }
        results = ResultFolder(spark, f"{output_folder}/{folder}")
        marker_path = results.path("_finished_edition.json")
        if rerun or storage.read_json(spark, marker_path) != fingerprint:
            storage.write_json(spark, marker_path, None)
            job(table, results, *job_args, stage_settings)
            storage.write_json(spark, marker_path, fingerprint)
            executed.append(stage)

    log.info(
        "stages run: %s; already finished: %s",
        executed,
        [s for s in stages if s not in executed],
    )
    return executed


def count_output_rows(spark: SparkSession, output_folder: str) -> DataFrame:
    """Count the stored rows in the curated table and in each output table."""
    tables = {"curated": CuratedTable(spark, f"{output_folder}/curated").read()}
    for folder, names in DELIVERED_TABLES.items():
        tables |= {
            name: spark.read.parquet(f"{output_folder}/{folder}/{name}")
            for name in names
        }
    return (
        get_table_shapes(tables)
        .withColumnRenamed("table_name", "output_name")
        .drop("column_count")
    )


def read_run_report(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the metrics saved by preprocessing and modelling, without scanning trip data."""
    return read_report_metrics(
        spark, f"{output_folder}/curated", f"{output_folder}/models"
    )
