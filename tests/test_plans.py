"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark import StorageLevel

from kerbline.cli import discover_queries
from kerbline.concurrency import run_concurrently
from kerbline.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    observe_size,
)
from kerbline.operators.reuse import cached, set_aside
from kerbline.operators.weather import join_weather
from kerbline.plans.preprocess import curate, fit_curation, preprocess
from kerbline.queries import conditions
from kerbline.queries.inputs import load_study_weather
from kerbline.sources import storage
from kerbline.sources.curated import CuratedTable
from kerbline.sources.folder import DataFolder
from tests import made_up
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
# HotSpot does not JIT-compile methods whose bytecode exceeds this size; they run interpreted.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def static_plans(set_conf):
    """Disable AQE so that plans and their generated code can be inspected before execution."""
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    set_conf("spark.sql.debug.maxToStringFields", "200")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_trip_scans(df):
    return [
        line
        for line in get_executed_plan(df).splitlines()
        if re.search("FileScan.*raw_trips", line)
    ]


def max_codegen_method_size(df):
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    )


@pytest.mark.usefixtures("static_plans")
class TestStaticPlans:
    def test_scan_uses_predicate_pushdown_and_column_pruning(self, spark, small_dir):
        (scan,) = find_trip_scans(QUERIES["top_zones"](spark, small_dir))
        pushed_filters, read_schema = re.search(
            r"PushedFilters: (.*), ReadSchema: (.*)", scan
        ).groups()
        assert (
            "GreaterThan(driver_pay,3.0)" in pushed_filters
            and "In(hvfhs_license_num" in pushed_filters
        )
        assert read_schema.count(":") == 7

    @pytest.mark.parametrize(
        "name",
        [
            "assemble_features",
            "borough_airport_earnings",
            "distance_baseline_metrics",
            "earnings_by_weather",
            "fare_leakage_check",
            "feature_group_ablation",
            "holdout_errors_by_segment",
            "index_categories",
            "monthly_zone_trends",
            "outlier_rule_comparison",
            "rain_effect_by_zone_hour",
            "regime_models",
            "service_box_stats",
            "time_split",
        ],
    )
    def test_plan_has_one_scan_fits_jit_limit_and_avoids_python_udfs(
        self, spark, small_dir, name
    ):
        df = QUERIES[name](spark, small_dir)
        assert len(find_trip_scans(df)) == 1
        assert max_codegen_method_size(df) < JIT_METHOD_SIZE_LIMIT
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop", get_executed_plan(df)
        )

    def test_curation_sorts_by_month_without_shuffling_trips(self, spark, small_dir):
        inputs = DataFolder(spark, small_dir)
        weather = load_study_weather(spark, small_dir)
        curation = fit_curation(inputs.trips(), weather)
        df = curate(inputs.trips(), weather, inputs.holidays(), curation)
        assert re.findall(r"\bExchange \w+\(?(\w*)", get_executed_plan(df)) == [
            "holiday_date"
        ]
        assert re.search("Sort|Join|Generate", get_executed_plan(df))[0] == "Sort"
        assert max_codegen_method_size(df) < JIT_METHOD_SIZE_LIMIT

    def test_vertices_are_projected_once(self, spark, small_dir):
        assert (
            get_executed_plan(QUERIES["reproject_shapes"](spark, small_dir)).count(
                "ATAN2"
            )
            == 1
        )

    def test_month_filter_prunes_partitions(self, spark, small_dir):
        november_df = QUERIES["write_trips_by_month"](spark, small_dir).where(
            "month = 11"
        )
        assert re.search(
            r"PartitionFilters: \[[^\]]*month#\d+ = 11", get_executed_plan(november_df)
        )


def test_preprocessing_takes_nine_passes_over_trip_data(spark, tmp_path):
    context = spark.sparkContext
    trips = [made_up.make_trip()] * 1000
    inputs = DataFolder(
        spark, made_up.write_data_folder(tmp_path / "in", raw_trips=trips)
    )
    context.setLocalProperty("spark.jobGroup.id", "preprocessing")
    try:
        metrics = preprocess(
            inputs, CuratedTable(spark, f"{tmp_path}/out"), rank_error=0
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)

    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("preprocessing"))
    # A long-running session evicts skipped stages immediately; they read no input records.
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    assert metrics["curated"]["rows"] == len(trips)
    assert sum(
        store.lastStageAttempt(stage).inputRecords() for stage in stages
    ) == 9 * len(trips)


@pytest.mark.parametrize("name", ["join_hourly_weather", "flag_holidays"])
def test_lookup_table_over_broadcast_limit_uses_shuffle_join(
    spark, awkward_dir, set_conf, name
):
    assert "BroadcastHashJoin" in get_executed_plan(QUERIES[name](spark, awkward_dir))
    set_conf(BROADCAST_LIMIT_SETTING, "10")
    df = QUERIES[name](spark, awkward_dir)
    assert "Broadcast" not in get_executed_plan(df)
    assert_matches_sql(df, getattr(conditions, f"{name.upper()}_SQL"), awkward_dir)


def test_observed_size_selects_join_strategy_without_scan(spark, set_conf):
    observed_df, observation = observe_size(spark.range(10))
    assert observed_df.count() == 10 and observation.get == {
        "bytes": 10 * len('{"id":0}')
    }
    failing_df = spark.range(10).where("assert_true(id < 0) IS NULL")
    for limit, join_strategy in (("80", "BroadcastHashJoin"), ("79", "SortMergeJoin")):
        set_conf(BROADCAST_LIMIT_SETTING, limit)
        lookup_df = broadcast_if_small(failing_df, observation.get["bytes"])
        assert join_strategy in get_executed_plan(spark.range(5).join(lookup_df, "id"))


def test_preprocessing_reports_zero_valid_trips_with_broadcast_disabled(
    spark, tmp_path, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    unpaid_trip = made_up.make_trip(driver_pay=0.0)
    weather = [
        {"datetime": unpaid_trip["pickup_datetime"], "feelslike": 50, "precip": 0}
    ]
    folder = made_up.write_data_folder(
        tmp_path / "in", raw_trips=[unpaid_trip], hourly_weather=weather
    )
    metrics = preprocess(
        DataFolder(spark, folder), CuratedTable(spark, f"{tmp_path}/out")
    )
    assert [
        metrics[name]["rows"] for name in ("raw_trips", "survivors", "curated")
    ] == [1, 0, 0]


def test_weather_shuffle_join_splits_skewed_partition(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, "10")
    for threshold in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        set_conf(f"spark.sql.adaptive.{threshold}", "4k")
    set_conf("spark.sql.shuffle.partitions", "32")
    hour_template = "timestampadd(HOUR, {}, TIMESTAMP_NTZ '2023-05-01') AS {}"
    skewed_hour_expr = hour_template.format(
        "if(id % 3 = 0, 0, id % 1000)", "pickup_hour"
    )
    trips = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id)", skewed_hour_expr
    )
    joined_df = join_weather(
        trips, spark.range(1000).selectExpr(hour_template.format("id", "datetime"))
    )
    assert len(joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


def test_cache_and_scratch_files_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), set_aside(spark.range(3)) as materialized_df:
        files = materialized_df.inputFiles()
        with cached(materialized_df) as cached_df:
            assert (
                cached_df.count() == 3 and cached_df.storageLevel != StorageLevel.NONE
            )
            raise ZeroDivisionError
    assert cached_df.storageLevel == StorageLevel.NONE
    assert files and not any(storage.exists(spark, file) for file in files)


def test_concurrent_actions_preserve_order_and_propagate_properties_and_errors(spark):
    context, key = spark.sparkContext, "kerbline.test"
    context.setLocalProperty(key, "inherited")
    results = run_concurrently(
        spark, spark.range(3).count, lambda: context.getLocalProperty(key)
    )
    assert results == [3, "inherited"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
