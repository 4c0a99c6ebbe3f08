"""Reproject zone shapes, join their names and export them as GeoJSON."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import polygons as geometry
from kerbline.functions.projection import EPSG_2263, LambertConic
from kerbline.operators.reuse import with_pushdown_barrier
from kerbline.sources.results import ResultFolder


def reproject_to_degrees(
    shapes_df: DataFrame, projection: LambertConic = EPSG_2263
) -> DataFrame:
    """Replace the projected ``polygons`` with an ``outline`` in longitude and latitude."""
    return shapes_df.withColumn(
        "outline", projection.polygons_to_degrees("polygons")
    ).drop("polygons")


def explode_vertices(outlines_df: DataFrame) -> DataFrame:
    """Explode outlines to one row per vertex, with zero-based polygon, ring and vertex indices."""
    keys = ["shape_id", "locationid"]
    nested_df = with_pushdown_barrier(outlines_df, ["outline"]).withColumnRenamed(
        "outline", "part"
    )
    for index_column in ("polygon_no", "ring_no", "vertex_no"):
        nested_df = nested_df.select(
            *keys, F.posexplode("part").alias(index_column, "part")
        )
        keys.append(index_column)
    return nested_df.select(
        *keys, F.get("part", 0).alias("longitude"), F.get("part", 1).alias("latitude")
    )


def with_centroid(outlines_df: DataFrame, only_if: Column | None = None) -> DataFrame:
    """Add the centroid's ``latitude`` and ``longitude``, limited to ``only_if`` rows if given."""
    centroid = geometry.centroid(F.col("outline"))
    centroids_df = outlines_df.withColumn(
        "_centre", centroid if only_if is None else F.when(only_if, centroid)
    )
    coordinates = {"latitude": F.col("_centre.y"), "longitude": F.col("_centre.x")}
    return centroids_df.withColumns(coordinates).drop("_centre")


def with_extent(outlines_df: DataFrame) -> DataFrame:
    """Add the bounding box (min and max longitude and latitude), ignoring invalid vertices."""
    extent = {}
    for axis, name in enumerate(("longitude", "latitude")):
        values = geometry.coordinates(F.col("outline"), axis)
        extent |= {
            f"min_{name}": F.array_min(values),
            f"max_{name}": F.array_max(values),
        }
    return outlines_df.withColumns(extent)


def get_first_shape_ids(shapes_df: DataFrame) -> DataFrame:
    """Return the lowest ``shape_id`` per zone without reading the polygons."""
    return shapes_df.groupBy("locationid").agg(F.min("shape_id").alias("shape_id"))


def deduplicate_shapes(shapes_df: DataFrame) -> DataFrame:
    """Keep the shape with the lowest ID per zone; the others are dropped, not merged.

    Spark also applies the rank limit before the shuffle, so each task sends one shape per zone.
    """
    zone_window = Window.partitionBy("locationid").orderBy(F.asc_nulls_last("shape_id"))
    ranked_df = shapes_df.withColumn("_shape_no", F.row_number().over(zone_window))
    return ranked_df.filter(F.col("_shape_no") == 1).drop("_shape_no")


def join_zone_names(lookup_df: DataFrame, shapes_df: DataFrame) -> DataFrame:
    """Inner join shapes to the zone lookup, flagging each zone's first shape with ``is_first``."""
    first_ids_df = get_first_shape_ids(shapes_df).withColumnRenamed(
        "shape_id", "_first_id"
    )
    joined_df = shapes_df.join(lookup_df.join(first_ids_df, "locationid"), "locationid")
    return joined_df.withColumn(
        "is_first", F.col("shape_id") == F.col("_first_id")
    ).drop("_first_id")


def build_zone_layer(
    lookup_df: DataFrame, shapes_df: DataFrame, projection: LambertConic = EPSG_2263
) -> DataFrame:
    """Return one row per mappable zone, with its names and first ``outline`` in degrees."""
    return reproject_to_degrees(
        deduplicate_shapes(shapes_df).join(lookup_df, "locationid"), projection
    )


def to_geojson_features(zones_df: DataFrame) -> DataFrame:
    """Serialise each zone as a single-line GeoJSON feature. Invalid outlines get a null geometry."""
    outline = F.col("outline")
    validated_df = zones_df.withColumn(
        "outline", F.when(geometry.is_drawable(outline), outline)
    )
    polygon_count = F.array_size(outline)
    geometry_type = F.when(polygon_count == 1, "Polygon").when(
        polygon_count > 1, "MultiPolygon"
    )

    def build_feature(coordinates: Column) -> Column:
        geometry_struct = F.struct(
            geometry_type.alias("type"), coordinates.alias("coordinates")
        )
        feature_struct = F.struct(
            F.lit("Feature").alias("type"),
            F.struct(F.col("locationid").alias("LocationID")).alias("properties"),
            F.when(outline.isNotNull(), geometry_struct).alias("geometry"),
        )
        return F.to_json(feature_struct, {"ignoreNullFields": "false"})

    return validated_df.select(
        "locationid",
        "shape_id",
        geometry_type.alias("geometry_type"),
        geometry.vertex_count(outline).alias("vertex_count"),
        F.when(polygon_count == 1, build_feature(F.get(outline, 0)))
        .otherwise(build_feature(outline))
        .alias("feature"),
    )


def write_geojson(features_df: DataFrame, results: ResultFolder) -> None:
    """Write one feature per line to ``zones.geojsonl``, overwriting any previous export."""
    results.save_lines("zones.geojsonl", features_df.select("feature"))
