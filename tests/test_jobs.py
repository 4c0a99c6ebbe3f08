"""Tests for pipeline stages, failure recovery and incremental monthly stores."""

import logging
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline import DEFAULT_STUDY, Month, Period, cli
from kerbline.analysis.maps import MapValue
from kerbline.operators.cleaning import filter_valid_trips
from kerbline.plans import stages
from kerbline.plans.increments import IncrementalTripStore, ZoneSummaryStore
from kerbline.plans.modelling import ModelSettings, prepare_model_input
from kerbline.plans.preprocess import CurationParams
from kerbline.queries import jobs, shared_sql
from kerbline.queries.inputs import raw_trips, load_study_zones
from kerbline.schemas import CURATED_TRIPS
from kerbline.sources import curated, storage
from kerbline.sources.curated import CuratedTable, CuratedTableNotReady
from kerbline.sources.reports import read_report
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

MAY = [Month(2023, 5)]
MAY_ROW_SQL = "SELECT 2023 year, 5 month, true has_weather, 1 x"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedJobFailure


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Run all pipeline stages and return the output directory."""
    output_dir = tmp_path_factory.mktemp("output")
    assert cli.main(["run", awkward_dir, str(output_dir)]) == 0
    return output_dir


def test_curated_table_has_expected_schema_and_monthly_partitions(spark, finished):
    partitions = {path.name for path in finished.glob("curated/year=2023/month=*")}
    assert partitions == {f"month={month}" for month in range(5, 12)}
    schema = (
        spark.read.parquet(f"{finished}/curated").drop("year", "has_weather").schema
    )
    assert {f.name: f.dataType for f in schema} == {
        f.name: f.dataType for f in CURATED_TRIPS
    }


def test_saved_curation_params_match_feature_vector_size(spark, finished):
    table = CuratedTable(spark, f"{finished}/curated")
    params = CurationParams.of_table(table)
    column_levels = [*params.trips.levels.values(), *params.weather.levels.values()]
    assert prepare_model_input(table).first().features.size == 4 + sum(
        len(levels) - 1 for levels in column_levels
    )


@pytest.mark.parametrize("layer", ["earnings_map", "demand_map"])
def test_map_layers_store_outlines_in_degrees(spark, awkward_dir, finished, layer):
    layer_df = spark.read.parquet(f"{finished}/analysis/{layer}").select(
        "locationid", "outline"
    )
    zones_df = load_study_zones(spark, awkward_dir).select(layer_df.columns)
    assert_same_rows(layer_df.collect(), zones_df.collect())
    vertex = layer_df.where("locationid = 1").first().outline[0][0][0]
    assert vertex == pytest.approx([-73.94, 40.72], abs=0.01)


def test_model_stage_reports_input_and_excluded_rows(spark, finished, capsys):
    report = read_report(spark, f"{finished}/models")
    df = spark.read.parquet(f"{finished}/curated")
    row_counts = {
        subject: metrics["rows"] for subject, metrics in report["figures"].items()
    }
    assert (
        row_counts["left_out"]
        == df.where("feelslike + precip_standardised IS NULL").count()
        > 0
    )
    assert sum(row_counts.values()) == df.count()
    assert [
        len(row["positions"]) == len(row["amounts"]) for row in report["preview"]
    ] == [True] * 5
    assert cli.main(["report", f"{finished}/curated", f"{finished}/models"]) == 0
    assert "share_kept" in capsys.readouterr().out


def test_analyse_and_model_accept_externally_written_chunks(
    spark, awkward_dir, finished, tmp_path
):
    df = CuratedTable(spark, f"{finished}/curated").read()
    for name, months in {
        "chunk_a": "(6, 7)",
        "chunk_b": "(8)",
        "backup": "(7)",
    }.items():
        df.where(f"month IN {months}").write.parquet(f"{tmp_path}/{name}.parquet")
    pattern = f"{tmp_path}/chunk_*.parquet"
    chunks_df = spark.read.parquet(pattern).drop(
        *(name for name in df.columns if "_vec" in name)
    )
    chunks_df = chunks_df.toPandas()

    assert (
        cli.main(
            ["analyse", pattern, awkward_dir, f"{tmp_path}/maps", "--map", "earnings"]
        )
        == 0
    )
    top_zone = (
        spark.read.parquet(f"{tmp_path}/maps/avg_earnings_map")
        .where("marker_rank = 1")
        .first()
    )
    avg_earnings = chunks_df[chunks_df.pulocationid == 1].earnings.mean()
    assert top_zone.marker_text == f"Airfield, Gate 1 -> {avg_earnings:.2f}"

    command = ["model", pattern, f"{tmp_path}/models", "--label", "earnings_per_hour"]
    command += [
        "--features",
        "trip_miles",
        "--train",
        "2023-05",
        "2023-07",
        "--strength",
        "1000",
    ]
    assert cli.main([*command, "--test", "2023-06"]) == 1
    assert cli.main([*command, "--test", "2023-08"]) == 0
    train = chunks_df[chunks_df.month < 8].dropna()
    lasso, linear = (
        spark.read.parquet(f"{tmp_path}/models/metrics").orderBy("model").collect()
    )
    _, intercept = np.polyfit(train.trip_miles, train.earnings_per_hour, 1)
    assert (linear.train_rows, linear.intercept) == pytest.approx(
        (len(train), intercept)
    )
    assert lasso.intercept == pytest.approx(train.earnings_per_hour.mean())


def test_completed_stages_are_skipped(spark, awkward_dir, finished):
    files = sorted(finished.rglob("*.parquet"))
    assert stages.run_stages(spark, awkward_dir, str(finished)) == []
    assert sorted(finished.rglob("*.parquet")) == files


def test_failed_stage_resumes_without_duplicating_rows(
    spark, awkward_dir, finished, monkeypatch
):
    row_counts = stages.count_output_rows(spark, str(finished)).collect()
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(stages, "compare_models", stop)
        stages.run_stages(spark, awkward_dir, str(finished), ["model"], rerun=True)
    assert stages.run_stages(spark, awkward_dir, str(finished)) == ["model"]
    assert stages.count_output_rows(spark, str(finished)).collect() == row_counts
    predictions_df = spark.read.parquet(f"{finished}/models/lasso_predictions")
    assert predictions_df.columns == ["earnings", "prediction"]


@pytest.mark.parametrize("stage", ["analyse", "model"])
def test_downstream_stages_reject_missing_or_incomplete_table(
    spark, tmp_path, monkeypatch, stage
):
    assert cli.main(["run", "unread", str(tmp_path), "--stage", stage]) == 1

    table = CuratedTable(spark, f"{tmp_path}/curated")
    df = spark.sql(MAY_ROW_SQL)
    table.write(df, MAY)
    table.finish(MAY)
    monkeypatch.setattr(curated, "write_by_month", stop)
    with pytest.raises(SimulatedJobFailure):
        table.write(df, MAY)
    with pytest.raises(CuratedTableNotReady):
        stages.run_stages(spark, "unread", str(tmp_path), [stage])


def test_changed_settings_rerun_affected_stages(spark, tmp_path, monkeypatch):
    def fake_preprocess(inputs, table, study, rank_error):
        settings = stages.build_manifest_settings(inputs, study, rank_error)
        table.write(spark.sql(MAY_ROW_SQL), MAY)
        table.finish(MAY, settings=settings)

    monkeypatch.setattr(stages, "preprocess", fake_preprocess)
    for job in ("analyse", "compare_models"):
        monkeypatch.setattr(stages, job, lambda *_: None)
    runs = [
        stages.run_stages(spark, "in", str(tmp_path), rank_error=e)
        for e in (0.01, 0.01, 0)
    ]
    assert runs == [list(stages.STAGES), [], list(stages.STAGES)]

    overrides = {"rank_error": 0, "modelling": ModelSettings(test_month=Month(2023, 9))}
    assert stages.run_stages(spark, "in", str(tmp_path), **overrides) == ["model"]
    overrides["map_values"] = [MapValue("earnings")]
    assert stages.run_stages(spark, "in", str(tmp_path), **overrides) == ["analyse"]


def test_approximate_curation_is_close_to_exact_count_and_logs_metrics(
    spark, small_dir, caplog
):
    with caplog.at_level(logging.INFO, "kerbline"):
        approx_df = jobs.curate_trips_approx(spark, small_dir)
    exact = run_sql(jobs.CURATE_TRIPS_SQL, small_dir)
    assert approx_df.columns == exact.column_names
    assert approx_df.count() == pytest.approx(exact.num_rows, rel=0.01)
    for message in (
        "'raw': (3000, 24)",
        "share of trips kept",
        "nulls in the weather export",
    ):
        assert message in caplog.text


def test_append_is_idempotent_and_preserves_earlier_partitions(
    spark, awkward_dir, tmp_path
):
    trips = filter_valid_trips(raw_trips(spark, awkward_dir))
    store = IncrementalTripStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.append(trips, DEFAULT_STUDY.holdout)
    store.start(trips, DEFAULT_STUDY.training)
    initial_files = set(tmp_path.rglob("*.parquet"))

    row_counts = set()
    for _ in range(2):
        IncrementalTripStore(spark, str(tmp_path)).append(trips, DEFAULT_STUDY.holdout)
        row_counts.add(store.read().where(F.col("month") == 11).count())
    assert len(row_counts) == 1 and row_counts != {0}
    assert initial_files < set(tmp_path.rglob("*.parquet"))

    rows_before = store.read().collect()
    store.append(trips, Period(date(2023, 11, 1), date(2023, 11, 4)))
    assert_same_rows(store.read().collect(), rows_before)


def test_out_of_order_batches_merge_exactly_once_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    trips = filter_valid_trips(raw_trips(spark, awkward_dir))
    is_late = F.day("pickup_datetime") > 10
    batches = {
        "late": trips.where(is_late),
        "none": trips.limit(0),
        "early": trips.where(~is_late),
    }
    ZoneSummaryStore(spark, str(tmp_path)).merge("late", batches["late"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(storage, "write_json", stop)
        ZoneSummaryStore(spark, str(tmp_path)).merge("early", batches["early"])

    store = ZoneSummaryStore(spark, str(tmp_path))
    assert [store.merge(*batch) for batch in batches.items()] == [False, True, True]
    expected_sql = f"""
        WITH {shared_sql.TRIPS_CTE}
        SELECT pulocationid, hvfhs_license_num, count(*) AS trip_count,
               CAST(count(DISTINCT month) AS INT) AS months_merged,
               avg(earnings_per_hour) AS avg_earnings_per_hour, max(pickup_datetime) AS last_pickup
        FROM valid GROUP BY 1, 2"""
    assert_matches_sql(store.read(), expected_sql, awkward_dir)


def test_cli_lists_queries_and_writes_query_output(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "top_zones" in capsys.readouterr().out
    assert (
        cli.main(["query", "top_zones", small_dir, "--output", f"{tmp_path}/top"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3
