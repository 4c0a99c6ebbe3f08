"""Tests for coordinate projection, centroids, GeoJSON export and map colour classes."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.analysis.maps import colour_class
from kerbline.functions.polygons import centroid
from kerbline.functions.projection import EPSG_2263, LambertConic
from kerbline.operators import zones
from kerbline.queries import maps
from kerbline.schemas import ZONE_SHAPES
from kerbline.sources.results import ResultFolder
from kerbline.sources.side_files import read_zone_features
from tests.comparison import run_sql
from tests.made_up import make_df, make_square

TRAPEZOID = [[0, 0], [4, 0], [3, 4], [0, 4], [0, 0]]
# The worked example in Snyder's manual, on the Clarke 1866 ellipsoid.
CONTINENTAL_PROJECTION = LambertConic(
    6378206.4, 294.978698, parallels=(33, 45), origin_latitude=23, central_meridian=-96
)


def evaluate_on_shape(spark, polygons, expression):
    return make_df(spark, [(1, 1, polygons)], ZONE_SHAPES).select(expression).first()[0]


@pytest.mark.parametrize(
    ("projection", "vertex", "degrees"),
    [
        (CONTINENTAL_PROJECTION, [1894410.9, 1564649.5], [-75, 35]),
        (EPSG_2263, [984250, 0], [-74, 40 + 10 / 60]),
    ],
)
def test_inverse_projection_matches_published_coordinates(
    spark, projection, vertex, degrees
):
    (((actual,),),) = evaluate_on_shape(
        spark, [[[vertex]]], projection.polygons_to_degrees("polygons")
    )
    assert actual == pytest.approx(degrees, abs=1e-6)


@pytest.mark.parametrize(
    ("polygons", "centre"),
    [
        ([[TRAPEZOID]], (37 / 21, 40 / 21)),
        ([[TRAPEZOID[::-1]]], (37 / 21, 40 / 21)),
        ([[TRAPEZOID[1:]]], (37 / 21, 40 / 21)),
        ([[make_square(0, 0, 4), make_square(0, 0, 2)]], (7 / 3, 7 / 3)),
        ([[make_square(0, 0, 2)], [make_square(10, 0, 2)[::-1]]], (6, 1)),
        ([[make_square(-74, 40, 2e-7)]], (-74 + 1e-7, 40 + 1e-7)),
    ],
)
def test_centroid_is_area_weighted(spark, polygons, centre):
    actual = evaluate_on_shape(spark, polygons, centroid(F.col("polygons")))
    assert tuple(actual) == pytest.approx(centre, abs=1e-12)


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_geojson_export_contains_first_shape_per_lookup_zone(spark, data_dir):
    vertices = run_sql(
        f"FROM ({maps.REPROJECT_SHAPES_SQL}) ORDER BY ALL", data_dir
    ).to_pandas()
    expected_shapes = run_sql(
        """SELECT locationid, shape_id, polygons FROM zone_shapes SEMI JOIN zone_lookup
           USING (locationid) QUALIFY shape_id = min(shape_id) OVER (PARTITION BY locationid)
           ORDER BY locationid""",
        data_dir,
    ).to_pylist()
    exported = sorted(maps.export_zone_geojson(spark, data_dir).collect())

    for row, shape in zip(exported, expected_shapes, strict=True):
        feature, polygons = json.loads(row.feature), shape["polygons"]
        points = vertices.loc[
            vertices.shape_id == shape["shape_id"], ["longitude", "latitude"]
        ]
        assert (feature["type"], row.shape_id) == ("Feature", shape["shape_id"])
        assert feature["properties"] == {"LocationID": shape["locationid"]}
        if not (polygons and all(p and all(p) for p in polygons)) or points.isna().any(
            axis=None
        ):
            assert (feature["geometry"], row.geometry_type, row.vertex_count) == (
                None,
                None,
                0,
            )
            continue
        geom_type, coords = (
            feature["geometry"]["type"],
            feature["geometry"]["coordinates"],
        )
        assert (
            geom_type
            == row.geometry_type
            == ("Polygon" if len(polygons) == 1 else "MultiPolygon")
        )
        coords = [coords] if geom_type == "Polygon" else coords
        assert [list(map(len, p)) for p in coords] == [
            list(map(len, p)) for p in polygons
        ]
        assert row.vertex_count == len(points)
        np.testing.assert_allclose(
            [v for p in coords for r in p for v in r], points, rtol=1e-11
        )


def test_write_geojson_overwrites_previous_export_and_round_trips(
    spark, awkward_dir, tmp_path
):
    features_df = maps.export_zone_geojson(spark, awkward_dir)
    for _ in range(2):
        zones.write_geojson(features_df, ResultFolder(spark, str(tmp_path)))
    exported_df = read_zone_features(spark, f"{tmp_path}/zones.geojsonl")
    actual_df = exported_df.select("locationid", "geometry_type")
    assert sorted(actual_df.collect()) == sorted(
        features_df.select(actual_df.columns).collect()
    )


@pytest.mark.parametrize(
    ("values", "classes"),
    [([0, 9, 10, 59, 60, None], [1, 1, 2, 6, 6, None]), ([7, 7, None], [1, 1, None])],
)
def test_colour_class_uses_equal_width_bins_with_inclusive_maximum(
    spark, values, classes
):
    df = make_df(spark, list(enumerate(values)), "zone int, x long")
    assert sorted(df.select("zone", colour_class("x")).collect()) == list(
        enumerate(classes)
    )
