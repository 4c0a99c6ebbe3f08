"""Tests for model queries against dense NumPy reference fits, and for fitting against MLlib."""

from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from kerbline import DEFAULT_STUDY, Month
from kerbline.models import moments, scoring
from kerbline.models.design import Design
from kerbline.models.linear import (
    ELASTIC_NET,
    LASSO,
    LEAST_SQUARES,
    RIDGE,
    LinearModel,
    Penalty,
    fit,
)
from kerbline.models.mllib import fit_boosted_trees, fit_on_vectors
from kerbline.models.solver import minimise_penalised_quadratic
from kerbline.models.split import TrainTestSplit, split_by_month
from kerbline.operators.profiling import compute_correlations
from kerbline.plans.modelling import benchmark_trees
from kerbline.queries import jobs, models, streams
from kerbline.queries.shared_sql import IS_HOLIDAY
from kerbline.sources.results import ResultFolder
from tests import comparison
from tests import dense_models as dense
from tests.made_up import make_df

assert_same_rows = partial(comparison.assert_same_rows, tolerance=1e-6)


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return dense.load_model_rows(awkward_dir)


@pytest.fixture(scope="module")
def train(rows):
    return dense.split(rows)[0]


@pytest.fixture(scope="module")
def holdout(rows):
    return dense.split(rows)[1]


def group_errors(model, eval_df, group_key):
    """Return the key, trip count, mean label, mean prediction and RMSE for each group."""
    return [
        (
            value,
            len(group),
            group[model.label].mean(),
            model.predict(group).mean(),
            model.rmse(group),
        )
        for value, group in eval_df.groupby(group_key)
    ]


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
@pytest.mark.parametrize(
    ("query", "l1"), [(models.fit_linear_model, 0), (models.fit_lasso_model, 1)]
)
def test_weights_match_reference(spark, data_dir, query, l1):
    train, _ = dense.split(dense.load_model_rows(data_dir))
    model = dense.fit(train, l1=l1)
    means = dense.terms(train).mean()
    expected = [
        (term, mean, model.weights.get(term, 0.0)) for term, mean in means.items()
    ]
    actual = query(spark, data_dir).collect()
    assert_same_rows(actual, [("intercept", 1.0, model.intercept), *expected])
    assert {row[0] for row in actual if not row[2]} == {
        row[0] for row in expected if not row[2]
    }


def test_ridge_and_elastic_net_match_reference(spark, awkward_dir, train, holdout):
    fits = {
        "ridge": dense.fit(train, l2=1),
        "elastic_net": dense.fit(train, l1=0.5, l2=0.5),
    }
    assert_same_rows(
        models.fit_ridge_and_elastic_net(spark, awkward_dir).collect(),
        [
            (
                name,
                len(train),
                len(holdout),
                model.objective(train),
                *model.errors(holdout),
            )
            for name, model in fits.items()
        ],
    )


def test_lasso_path_matches_reference(spark, medium_dir):
    train, holdout = dense.split(dense.load_model_rows(medium_dir))
    fits = {l1: dense.fit(train, l1=l1) for l1 in (3.0, 1.0, 0.3, 0.1, 0.03, 0.01)}
    assert_same_rows(
        models.lasso_path(spark, medium_dir).collect(),
        [
            (
                step,
                l1,
                model.objective(train),
                sum(model.weights != 0),
                *model.errors(holdout),
            )
            for step, (l1, model) in enumerate(fits.items(), start=1)
        ],
    )


def test_predict_holdout_scores_every_trip(spark, awkward_dir, train, holdout):
    assert len(dense.filter_seen_categories(holdout, train)) < len(holdout)
    trips = holdout[
        ["service", "pickup_datetime", "pulocationid", "trip_miles", "earnings"]
    ]
    expected = [
        (name, *row)
        for name, l1 in (("linear", 0), ("lasso", 1))
        for row in trips.assign(p=dense.fit(train, l1=l1).predict(holdout)).itertuples(
            index=False
        )
    ]
    assert_same_rows(models.predict_holdout(spark, awkward_dir).collect(), expected)


def test_backtest_matches_reference(spark, awkward_dir, rows):
    expected = []
    for month in range(6, 12):
        train, test = dense.split(rows, month)
        model = dense.fit(train)
        eval_df = dense.filter_seen_categories(test, train)
        expected.append(
            (month, len(train), len(eval_df), model.rmse(train), *model.errors(eval_df))
        )
    assert_same_rows(
        models.rolling_month_backtest(spark, awkward_dir).collect(), expected
    )


def test_ablation_matches_reference(spark, awkward_dir, train, holdout):
    eval_df = dense.filter_seen_categories(holdout, train)
    names = ["none", *dense.MEASURES, *dense.CATEGORIES]
    fits = {name: dense.fit(train, without=name) for name in names}
    assert_same_rows(
        models.feature_group_ablation(spark, awkward_dir).collect(),
        [
            (name, len(eval_df), m.rmse(train), *m.errors(eval_df))
            for name, m in fits.items()
        ],
    )


@pytest.mark.parametrize(
    ("query", "key"),
    [(models.regime_models, "regime"), (models.borough_models, "borough")],
)
def test_per_segment_models_match_reference(
    spark, awkward_dir, train, holdout, query, key
):
    expected = []
    for value, group in train.groupby(key):
        model = dense.fit(group)
        eval_df = dense.filter_seen_categories(holdout[holdout[key] == value], group)
        expected.append(
            (value, len(group), len(eval_df), model.rmse(group), *model.errors(eval_df))
        )
    assert_same_rows(query(spark, awkward_dir).collect(), expected)


def test_errors_by_segment_match_reference(spark, awkward_dir, train, holdout):
    model = dense.fit(train)
    eval_df = dense.filter_seen_categories(holdout, train)
    expected = [
        (name, str(value), *metrics)
        for name in dense.CATEGORIES
        for value, *metrics in group_errors(model, eval_df, name)
    ]
    assert_same_rows(
        models.holdout_errors_by_segment(spark, awkward_dir).collect(), expected
    )


def test_hourly_earnings_model_matches_reference(spark, awkward_dir, train, holdout):
    model = dense.fit(train, label="earnings_per_hour")
    zone_hour_errors = group_errors(
        model, dense.filter_seen_categories(holdout, train), ["pulocationid", "hour"]
    )
    expected = [(*zone_hour, *metrics) for zone_hour, *metrics, _ in zone_hour_errors]
    assert_same_rows(
        models.hourly_earnings_model(spark, awkward_dir).collect(), expected
    )


def test_streaming_daily_errors_match_reference(spark, awkward_dir, train, holdout):
    expected = group_errors(
        dense.fit(train), dense.filter_seen_categories(holdout, train), "pickup_date"
    )
    assert_same_rows(streams.stream_score_trips(spark, awkward_dir).collect(), expected)


def test_curated_table_models_match_reference(spark, awkward_dir):
    train, holdout = dense.split(dense.load_model_rows(awkward_dir, "trimmed"))
    fits = {"linear": dense.fit(train), "lasso": dense.fit(train, l1=1)}
    assert_same_rows(
        jobs.compare_models(spark, awkward_dir).collect(),
        [
            (name, len(train), len(holdout), model.intercept, *model.errors(holdout))
            for name, model in fits.items()
        ],
    )


def test_mllib_regression_metrics_match_reference(spark, medium_dir):
    train, holdout = dense.split(dense.load_model_rows(medium_dir))
    (metrics,) = models.regression_metrics(spark, medium_dir).collect()
    assert tuple(metrics) == pytest.approx(dense.fit(train).errors(holdout), rel=1e-3)


def test_fit_on_vectors_stage_input_is_bounded_by_file_size(spark, tmp_path, stages_of):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "sin(id) AS x", "3 * x + 1 AS y"
    )
    df.write.parquet(f"{tmp_path}/rows")
    file_bytes = sum(file.stat().st_size for file in tmp_path.glob("rows/*.parquet"))
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    vectors_df = assembler.transform(spark.read.parquet(f"{tmp_path}/rows"))
    fitted_models = []
    stages = stages_of(
        lambda: fitted_models.append(fit_on_vectors(vectors_df, label="y"))
    )
    assert max(stage.inputBytes() for stage in stages) < 1.5 * file_bytes
    (model,) = fitted_models
    assert model.summary.numInstances == 50_000
    assert [model.intercept, *model.coefficients] == pytest.approx([1, 3])


def test_boosted_tree_holdout_rmse_is_comparable_to_linear_model(spark, medium_dir):
    train, holdout = dense.split(dense.load_model_rows(medium_dir))
    eval_df = dense.filter_seen_categories(holdout, train)
    boosted, linear = sorted(models.boosted_tree_model(spark, medium_dir).collect())
    metrics = dense.fit(train).errors(eval_df)
    assert_same_rows([linear], [("linear", len(train), len(eval_df), *metrics)])
    assert boosted[:3] == ("boosted", len(train), len(eval_df))
    assert linear.rmse != boosted.rmse < 1.1 * linear.rmse


def test_boosted_trees_outperform_linear_model_on_zone_hour_interaction(
    spark, tmp_path
):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id",
        "id % 4 AS pulocationid",
        "id DIV 4 % 6 AS hour",
        "1 + id % 7 / 7 AS trip_miles",
        "trip_miles + if(pulocationid = 1 AND hour < 2, 30, 10) AS earnings",
        *(f"0 AS {name}" for name in ("feelslike", "precip", "holiday", "weekday")),
        *(f"'same' AS {name}" for name in ("service", "preciptype")),
    )
    split = TrainTestSplit(df.where("id < 2400"), df.where("id >= 2400"))
    boosted, linear = sorted(
        benchmark_trees(split, ResultFolder(spark, str(tmp_path))).collect()
    )
    assert boosted.rmse < 0.1 * linear.rmse
    predictions_df = spark.read.parquet(f"{tmp_path}/boosted_predictions")
    assert (predictions_df.count(), predictions_df.columns) == (
        600,
        ["earnings", "prediction"],
    )


@pytest.fixture
def fitted_parts(monkeypatch):
    """Record the row count of each input partition for every MLlib ``fit`` call."""
    sizes = []
    for estimator_cls in (GBTRegressor, LinearRegression):

        def spy_fit(estimator, rows, original_fit=estimator_cls.fit):
            sizes.append(
                [n for _, n in rows.groupBy(F.spark_partition_id()).count().collect()]
            )
            return original_fit(estimator, rows)

        monkeypatch.setattr(estimator_cls, "fit", spy_fit)
    return sizes


@pytest.fixture
def one_large_part(spark):
    """Return a single-partition DataFrame of 3,000 rows, half of them duplicates of one row."""
    ids_df = spark.range(3000, numPartitions=1).selectExpr("greatest(id, 1499) AS id")
    return ids_df.selectExpr(
        "sin(id) AS x", "id % 7 AS a", "3 * x + a + cos(id * id) AS y"
    )


def test_partition_size_limit_preserves_tree_predictions(
    one_large_part, fitted_parts, set_conf
):
    train_moments = moments.measure(one_large_part, Design("y", ("x",), ("a",)))
    baseline = fit_boosted_trees(one_large_part, train_moments, maxIter=2, maxDepth=2)
    set_conf("spark.kerbline.trainingRowsPerTask", "250")
    repartitioned = fit_boosted_trees(
        one_large_part, train_moments, maxIter=2, maxDepth=2
    )
    assert fitted_parts[0] == [3000]
    assert sum(fitted_parts[1]) == 3000 and max(fitted_parts[1]) <= 250
    assert_same_rows(
        *(
            model.predict(one_large_part).collect()
            for model in (repartitioned, baseline)
        )
    )


def test_wide_fit_respects_partition_size_limit(
    one_large_part, fitted_parts, set_conf, monkeypatch
):
    design = Design("y", ("x",), ("a",))
    direct_model = fit(moments.measure(one_large_part, design))
    set_conf("spark.kerbline.trainingRowsPerTask", "250")
    monkeypatch.setattr(moments, "DIRECT_INDICATORS", 2)
    wide_model = fit(moments.measure(one_large_part, design))
    (partition_sizes,) = fitted_parts
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 250
    assert wide_model.weights == pytest.approx(direct_model.weights, abs=1e-4)


def test_next_month_forecast_matches_reference(spark, small_dir):
    trips = dense.load_model_rows(small_dir)
    weather_sql = f"""
        SELECT datetime, feelslike, precip, coalesce(preciptype, 'None') AS preciptype,
               dayofweek(datetime) + 1 AS weekday, hour(datetime) AS hour, {IS_HOLIDAY} AS holiday
        FROM (SELECT *, CAST(datetime AS DATE) AS pickup_date FROM hourly_weather)
        WHERE strftime(datetime, '%Y-%m') = '2023-12' AND isfinite(feelslike + precip)
          AND datetime = date_trunc('hour', datetime)"""
    by_zone = trips.groupby("pulocationid")
    service_shares = by_zone.service.value_counts(normalize=True).reset_index()
    zone_profiles = service_shares.merge(by_zone.trip_miles.mean().reset_index()).query(
        "pulocationid < 12"
    )
    weather_df = comparison.run_sql(weather_sql, small_dir).to_pandas()
    scenarios = dense.filter_seen_categories(
        weather_df.merge(zone_profiles, "cross"), trips
    )
    weighted = (
        dense.fit(trips, "earnings_per_hour").predict(scenarios) * scenarios.proportion
    )
    grouped = scenarios.assign(weighted=weighted).groupby(["pulocationid", "datetime"])
    expected = (
        (grouped.weighted.sum() / grouped.proportion.sum())
        .reset_index()
        .itertuples(index=False)
    )
    actual = (
        models.forecast_zone_hours(spark, small_dir)
        .where("pulocationid < 12")
        .collect()
    )
    assert actual
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_terms_and_null_metrics(spark, empty_dir):
    for query in (
        models.fit_linear_model,
        models.regime_models,
        streams.stream_score_trips,
    ):
        assert query(spark, empty_dir).isEmpty()
    assert models.forecast_zone_hours(spark, empty_dir).isEmpty()
    assert sorted(models.rolling_month_backtest(spark, empty_dir).collect()) == [
        (month, 0, 0, None, None, None) for month in range(6, 12)
    ]
    assert [
        row.rmse for row in models.boosted_tree_model(spark, empty_dir).collect()
    ] == [None] * 2
    assert models.regression_metrics(spark, empty_dir).collect() == [(None, None)]


def test_constant_features_have_zero_weight(spark, constant_dir):
    weights = dict(
        models.fit_linear_model(spark, constant_dir).select("term", "weight").collect()
    )
    assert weights.pop("intercept") == 12.5 and set(weights.values()) == {0}


@pytest.mark.parametrize("penalty", [LEAST_SQUARES, LASSO, RIDGE, ELASTIC_NET], ids=str)
def test_penalties_and_metrics_match_mllib(spark, penalty):
    rng = np.random.default_rng(5)
    x = rng.normal([0, 60, 1], [1, 15, 0.1], (200, 3))
    y = x @ [4, -0.3, 0.5] + rng.normal(7, 2, 200)
    df = make_df(spark, np.c_[x, y].tolist(), "a double, b double, c double, y double")
    vectors_df = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(df)

    model = fit(moments.measure(df, Design("y", ("a", "b", "c"))), penalty)
    mllib_model = fit_on_vectors(vectors_df, penalty, "y")
    mllib_weights = [mllib_model.intercept, *mllib_model.coefficients]
    assert list(model.weights.values()) == pytest.approx(mllib_weights, abs=1e-4)

    scored = scoring.predict(df, model)
    evaluators = (
        RegressionEvaluator(labelCol="y", metricName=name) for name in ("rmse", "r2")
    )
    metrics = scored.agg(scoring.rmse("y"), scoring.r2("y")).first()
    assert list(metrics) == pytest.approx(
        [evaluator.evaluate(scored) for evaluator in evaluators]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    rows=st.integers(2, 30),
    columns=st.integers(1, 40),
    l1=st.sampled_from([1e-3, 0.1, 5]),
)
def test_lasso_satisfies_kkt_conditions_with_duplicate_columns_and_few_rows(
    seed, rows, columns, l1
):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rows, columns))[:, rng.integers(columns, size=columns)]
    gram = x.T @ x / rows
    xty = x.T @ rng.normal(0, 10, rows) / rows
    weights = minimise_penalised_quadratic(gram, xty, l1)
    neg_gradient = xty - gram @ weights
    assert np.all(np.abs(neg_gradient) <= l1 + 1e-6)
    assert neg_gradient[weights != 0] == pytest.approx(
        l1 * np.sign(weights[weights != 0]), abs=1e-6
    )


def test_model_round_trips_and_handles_unseen_levels(spark, tmp_path):
    schema = "x double, kind string, y double"
    examples = [
        (x, kind, 2 * x + (4 if kind == "a" else 1)) for x, kind in enumerate("aaabb")
    ]
    design = Design("y", ("x",), ("kind",))
    model = fit(
        moments.measure(make_df(spark, [*examples, (1, None, 99)], schema), design)
    )
    assert model.weights == pytest.approx(
        {"intercept": 1, "x": 2, "kind=a": 3, "kind=b": 0}
    )

    model.save(spark, f"{tmp_path}/model.json")
    assert LinearModel.load(spark, f"{tmp_path}/model.json") == model
    new_df = make_df(spark, [(10, "a", None), (10, "new", None)], schema)
    predictions = [row.prediction for row in scoring.predict(new_df, model).collect()]
    assert predictions == pytest.approx([24, 21])
    assert scoring.predict(new_df, model, seen_only=True).count() == 1


@pytest.mark.parametrize("penalty", [LEAST_SQUARES, Penalty(0.2, 0.5)], ids=str)
def test_wide_fit_matches_direct_fit(spark, monkeypatch, penalty):
    columns = ("id % 2 AS half", "id % 7 AS a", "string(id % 30) AS b", "sin(id) AS x")
    df = spark.range(500, numPartitions=1).selectExpr(
        *columns, "3 * x + a + cos(id * id) AS y"
    )
    design = Design("y", ("x",), ("a", "b"))
    direct_model = fit(moments.measure(df, design), penalty)
    monkeypatch.setattr(moments, "DIRECT_TERM_PAIRS", 10)
    even_moments, odd_moments = moments.compute_segment_moments(
        df, design, df.half
    ).values()
    wide_model = fit(even_moments + odd_moments, penalty)
    assert even_moments.wide_rows is not None
    assert wide_model.weights == pytest.approx(direct_model.weights, abs=1e-4)
    assert wide_model.objective == pytest.approx(direct_model.objective)


def test_fit_handles_high_cardinality_category(spark):
    df = spark.range(15_000, numPartitions=1).selectExpr(
        "id % 5000 AS zone", "zone % 7 AS y"
    )
    model = fit(moments.measure(df, Design("y", (), ("zone",))))
    assert len(model.level_weights("zone")) == 5000
    assert scoring.predict(df, model).agg(scoring.rmse("y")).first()[0] < 1e-3


@pytest.mark.parametrize("huge", [(1e160, 2.0), (2.0, 1e160)], ids=["feature", "label"])
def test_overflow_returns_no_weights_and_null_metrics(spark, huge):
    df = make_df(spark, [(1.0, 3.0), (3.0, 8.0), huge], "x double, y double")
    model = fit(moments.measure(df, Design("y", ("x",))))
    assert (model.train_rows, model.train_rmse, model.weights) == (3, None, {})
    assert compute_correlations(df, ["x"], "y").first().correlation is None


def test_split_by_month_returns_disjoint_train_and_test_sets(spark):
    months = [
        (2023, 4),
        (2023, 5),
        (2023, 10),
        (2023, 11),
        (2023, 12),
        (2024, 5),
        (None, None),
    ]
    df = make_df(spark, months, "year int, month int")
    train_months = DEFAULT_STUDY.training.months
    train, test = split_by_month(df, train_months, Month(2023, 11))
    assert (train.collect(), test.collect()) == ([(2023, 5), (2023, 10)], [(2023, 11)])
    with pytest.raises(ValueError, match="training months"):
        split_by_month(df, train_months, Month(2023, 10))
