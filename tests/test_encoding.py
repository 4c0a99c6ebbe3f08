"""Tests for z-score standardisation, categorical encoding and feature vector assembly."""

import json
from collections import Counter
from dataclasses import asdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer

from kerbline import DEFAULT_STUDY
from kerbline.models.features import build_trip_vectors
from kerbline.operators import encoding
from kerbline.operators.cleaning import filter_valid_trips
from kerbline.operators.fitted import Encoding, fit_encoding
from kerbline.operators.outliers import fit_bounds_and_scales
from kerbline.operators.scaling import fit_scales, standardise
from kerbline.queries import features
from kerbline.queries.inputs import load_study_weather
from kerbline.sources.folder import DataFolder
from tests.made_up import NULL_AND_NON_FINITE, make_df


@pytest.mark.parametrize(
    ("values", "scores"),
    [
        (
            [1.0, 2.0, 3.0, *NULL_AND_NON_FINITE],
            [-1.0, 0.0, 1.0, None, None, None, None],
        ),
        ([0.1] * 23, [None] * 23),
        ([5.0], [None]),
        ([None], [None]),
    ],
)
def test_z_scores_use_sample_stddev_and_are_null_when_undefined(spark, values, scores):
    df = make_df(spark, [(value,) for value in values], "x double")
    assert [
        row[1] for row in standardise(df, fit_scales(df, ["x"])).collect()
    ] == scores


@pytest.mark.parametrize("unit", [1.0, 1e160, 5e307])
def test_standalone_and_combined_scale_fits_handle_overflow(spark, unit):
    df = make_df(
        spark, [(unit, 1), (2 * unit, 1), (3 * unit, 9), (None, 5)], "x double, y long"
    )
    _, combined_scales = fit_bounds_and_scales(df, "y", ["x"], rank_error=0)
    for scales in (fit_scales(df, ["x"]), combined_scales):
        scores = [row.x_standardised for row in standardise(df, scales).collect()]
        assert scores == pytest.approx([-1, 0, 1, None])


def test_one_hot_encoding_matches_mllib(spark):
    df = make_df(spark, [(2,), (10,), (3,), (3,)], "zone long")
    levels = encoding.fit_levels(df, ["zone"])
    assert levels == {"zone": ["3", "10", "2"]}
    stages = [
        StringIndexer(inputCol="zone", outputCol="zone_index"),
        OneHotEncoder(inputCol="zone_index", outputCol="zone_vec"),
    ]
    mllib_df = Pipeline(stages=stages).fit(df).transform(df)
    assert encoding.with_one_hot(df, levels).collect() == mllib_df.collect()


def test_deserialised_encoding_applies_to_new_rows(spark):
    schema = "x double, kind string"
    train_df = make_df(spark, [(1.0, "a"), (2.0, "b"), (3.0, None)], schema)
    fitted = fit_encoding(train_df, ["x"], ["kind"])
    loaded = Encoding.from_dict(json.loads(json.dumps(asdict(fitted))))
    seen, unseen = loaded.apply(
        make_df(spark, [(4.0, "a"), (2.0, "c")], schema)
    ).collect()
    assert (seen.x_standardised, seen.kind_index, list(seen.kind_vec)) == (
        2.0,
        0,
        [1.0],
    )
    assert (unseen.kind_index, unseen.kind_vec) == (None, None)


def test_fit_levels_rejects_high_cardinality_column(spark, set_conf):
    set_conf(encoding.LEVEL_LIMIT_SETTING, "5")
    assert len(encoding.fit_levels(spark.range(5), ["id"])["id"]) == 5
    with pytest.raises(ValueError, match="over 5 values"):
        encoding.fit_levels(spark.range(6), ["id"])
    assert len(encoding.fit_levels(spark.range(6), ["id"], max_levels=6)["id"]) == 6


def test_missing_weather_raises_when_weather_is_required(spark, awkward_dir):
    inputs = DataFolder(spark, awkward_dir)
    vectors_df = build_trip_vectors(
        filter_valid_trips(inputs.trips()),
        load_study_weather(spark, awkward_dir),
        inputs.holidays(),
        DEFAULT_STUDY.period,
        refuse_missing_weather=True,
    )
    with pytest.raises(SparkRuntimeException, match="no complete weather"):
        vectors_df.select("features").collect()


def test_preview_returns_five_rows_of_model_input(spark, awkward_dir, empty_dir):
    preview_counts, all_counts = (
        Counter(map(str, query(spark, awkward_dir).collect()))
        for query in (features.preview_rows, features.assemble_features)
    )
    assert preview_counts.total() == 5 and preview_counts <= all_counts
    assert features.preview_rows(spark, empty_dir).isEmpty()
