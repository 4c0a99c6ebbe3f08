"""Queries for zone geometry and map layers."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analysis import maps, summaries
from kerbline.operators import zones
from kerbline.queries import shared_sql as sql
from kerbline.queries.inputs import load_study_trips, load_study_zones
from kerbline.sources.folder import DataFolder
from kerbline.sources.results import scratch_results

# Computes latitude by fixed-point iteration to cross-check the library's series expansion.
_VERTICES = f"""
cone AS (
    SELECT sqrt(2 / 298.257222101e0 - pow(298.257222101e0, -2)) AS e,
           [radians(40 + 40 / 60), radians(41 + 2 / 60), radians(40 + 10 / 60)] AS lats,
           [cos(p) / sqrt(1 - pow(e * sin(p), 2)) FOR p IN lats] AS m,
           [tan(pi() / 4 - p / 2) * pow((1 + e * sin(p)) / (1 - e * sin(p)), e / 2) FOR p IN lats]
               AS t,
           ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n,
           6378137e0 * 3937 / 1200 * m[1] / n / pow(t[1], n) AS size),
parts AS (
    SELECT shape_id, locationid, generate_subscripts(polygons, 1) - 1 AS polygon_no,
           unnest(polygons) AS part
    FROM zone_shapes),
rings AS (
    SELECT * EXCLUDE (part), generate_subscripts(part, 1) - 1 AS ring_no, unnest(part) AS ring
    FROM parts),
points AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) - 1 AS vertex_no, unnest(ring) AS point
    FROM rings),
vertices AS (
    SELECT *, {sql.finite("point[1]")} - 984250 AS east,
           c.size * pow(c.t[3], c.n) - {sql.finite("point[2]")} AS south,
           pow(sqrt(east * east + south * south) / c.size, 1 / c.n) AS tangent,
           degrees(atan2(east, south) / c.n) - 74 AS longitude,
           degrees(list_reduce(list_resize([0.7e0], 8, 0), lambda p, step: pi() / 2 - 2 * atan(
               tangent * pow((1 - c.e * sin(p)) / (1 + c.e * sin(p)), c.e / 2)))) AS latitude
    FROM (SELECT *, (SELECT cone FROM cone) AS c FROM points))"""

_CENTROIDS = f"""{_VERTICES},
edges AS (
    SELECT shape_id, polygon_no, ring_no,
           min(longitude) OVER shape AS x0, min(latitude) OVER shape AS y0,
           longitude - x0 AS x, latitude - y0 AS y,
           coalesce(lead(longitude) OVER ring, first(longitude) OVER ring) - x0 AS next_x,
           coalesce(lead(latitude) OVER ring, first(latitude) OVER ring) - y0 AS next_y,
           x * next_y - next_x * y AS swept
    FROM vertices
    WINDOW shape AS (PARTITION BY shape_id),
           ring AS (PARTITION BY shape_id, polygon_no, ring_no ORDER BY vertex_no)),
ring_sums AS (
    SELECT shape_id, x0, y0, sign(sum(swept)) * if(ring_no = 0, 1, -1) AS way,
           way * sum(swept) AS area, count(*) - count(x) AS broken,
           way * sum(swept * (x + next_x)) / 3 AS mx, way * sum(swept * (y + next_y)) / 3 AS my
    FROM edges GROUP BY shape_id, x0, y0, polygon_no, ring_no),
centroids AS (
    SELECT shape_id, y0 + sum(my) / sum(area) AS latitude, x0 + sum(mx) / sum(area) AS longitude
    FROM ring_sums
    WHERE shape_id NOT IN (SELECT shape_id FROM parts WHERE part IS NULL)
      AND shape_id NOT IN (SELECT shape_id FROM rings WHERE ring IS NULL)
    GROUP BY shape_id, x0, y0 HAVING sum(broken) = 0 AND sum(area) > 1e-12 * sum(abs(area)))"""

_MAP_ZONES = """
map_zones AS (
    SELECT locationid, zone_name, min(shape_id) AS shape_id
    FROM zone_lookup JOIN zone_shapes USING (locationid) GROUP BY 1, 2)"""


def _colour_class_sql(column: str) -> str:
    low, high = (
        f"(SELECT {agg_func}({column}) FROM zone_summary)"
        for agg_func in ("min", "max")
    )
    return f"""CAST(CASE WHEN {column} IS NULL THEN NULL WHEN {low} = {high} THEN 1
        ELSE least(6, 1 + floor(6 * ({column} - {low}) / ({high} - {low}))) END AS INT)"""


def reproject_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone shape vertex, reprojected to longitude and latitude."""
    return zones.explode_vertices(_load_outlines(spark, data_dir))


REPROJECT_SHAPES_SQL = f"""
WITH {_VERTICES}
SELECT shape_id, locationid, CAST(polygon_no AS INT) AS polygon_no, CAST(ring_no AS INT) AS ring_no,
       CAST(vertex_no AS INT) AS vertex_no, longitude, latitude
FROM vertices"""


def shape_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape's area-weighted centroid in degrees, used to position its marker."""
    return zones.with_centroid(_load_outlines(spark, data_dir)).drop("outline")


SHAPE_CENTROIDS_SQL = f"""
WITH {_CENTROIDS}
SELECT shape_id, locationid, latitude, longitude
FROM zone_shapes LEFT JOIN centroids USING (shape_id)"""


def join_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join shapes to the zone lookup, adding bounding boxes and flagging those drawn on maps."""
    extents_df = zones.with_extent(_load_outlines(spark, data_dir)).drop("outline")
    joined_df = zones.join_zone_names(
        DataFolder(spark, data_dir).zone_lookup(), extents_df
    )
    key_cols = extents_df.columns[:2]
    extent_cols = extents_df.columns[2:]
    return joined_df.select(
        *key_cols, "borough", "zone_name", "service_zone", "is_first", *extent_cols
    )


JOIN_ZONE_SHAPES_SQL = f"""
WITH {_VERTICES}
SELECT shape_id, locationid, borough, zone_name, service_zone,
       shape_id = min(shape_id) OVER (PARTITION BY locationid) AS is_first,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude
FROM zone_shapes JOIN zone_lookup USING (locationid) LEFT JOIN vertices USING (shape_id, locationid)
GROUP BY 1, 2, 3, 4, 5"""


def export_zone_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write newline-delimited GeoJSON with one feature per zone, and return the features."""
    features_df = zones.to_geojson_features(load_study_zones(spark, data_dir))
    zones.write_geojson(features_df, scratch_results(spark, "maps"))
    return features_df


def zone_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which zone IDs are missing from the maps, have no trips, or have multiple shapes."""
    inputs = DataFolder(spark, data_dir)
    return maps.check_zone_coverage(
        inputs.trips(), inputs.zone_lookup(), inputs.zone_shapes()
    )


ZONE_COVERAGE_AUDIT_SQL = """
SELECT id AS locationid,
       (SELECT count(*) FROM raw_trips WHERE pulocationid = id) AS trip_count,
       (SELECT count(*) FROM zone_shapes WHERE locationid = id) AS shape_count,
       id IN (SELECT locationid FROM zone_lookup) AS in_lookup,
       CASE WHEN id NOT IN (SELECT locationid FROM zone_lookup JOIN zone_shapes USING (locationid))
            THEN 'unmapped'
            WHEN EXISTS (FROM raw_trips WHERE pulocationid = id) THEN 'mapped'
            ELSE 'no_data' END AS map_status
FROM (SELECT pulocationid AS id FROM raw_trips
      UNION SELECT locationid FROM zone_lookup UNION SELECT locationid FROM zone_shapes)
WHERE id IS NOT NULL"""


def join_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and earnings by zone name, for zones that have both trips and a shape."""
    summary_df = summaries.summarise_by_zone(load_study_trips(spark, data_dir))
    joined_df = maps.join_zone_metrics(
        load_study_zones(spark, data_dir), summary_df, "inner"
    )
    return joined_df.select(
        "locationid", "shape_id", "zone_name", *summary_df.columns[1:]
    )


JOIN_ZONE_STATS_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.ZONE_SUMMARY_CTE}, {_MAP_ZONES}
SELECT locationid, shape_id, zone_name, zone_summary.* EXCLUDE (pulocationid)
FROM map_zones JOIN zone_summary ON pulocationid = locationid"""


def earnings_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earnings layer with geometry; return colour classes and top-zone markers."""
    summary_df = summaries.summarise_by_zone(load_study_trips(spark, data_dir))
    layer_df = maps.build_earnings_layer(summary_df, load_study_zones(spark, data_dir))
    return scratch_results(spark, "maps").save("earnings_map", layer_df).drop("outline")


EARNINGS_MAP_LAYER_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.ZONE_SUMMARY_CTE}, {_MAP_ZONES}, {_CENTROIDS},
markers AS (
    SELECT locationid, latitude, longitude,
           CAST(row_number() OVER (ORDER BY avg_earnings_per_hour DESC, locationid) AS INT)
               AS marker_rank,
           zone_name || printf(' -> %.2f', {sql.round_to_cents("log_avg_earnings_per_hour")})
               AS marker_text
    FROM map_zones JOIN zone_summary ON pulocationid = locationid
    LEFT JOIN centroids USING (shape_id) QUALIFY marker_rank <= 3)
SELECT locationid, zone_name, avg_earnings_per_hour, log_avg_earnings_per_hour,
       {_colour_class_sql("avg_earnings_per_hour")} AS raw_class,
       {_colour_class_sql("log_avg_earnings_per_hour")} AS log_class,
       marker_rank, marker_text, latitude, longitude
FROM map_zones LEFT JOIN zone_summary ON pulocationid = locationid
LEFT JOIN markers USING (locationid)"""


def demand_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the demand layer with geometry; return each zone's pickup count and colour class."""
    summary_df = summaries.summarise_by_zone(load_study_trips(spark, data_dir))
    layer_df = maps.build_demand_layer(summary_df, load_study_zones(spark, data_dir))
    return scratch_results(spark, "maps").save("demand_map", layer_df).drop("outline")


DEMAND_MAP_LAYER_SQL = f"""
WITH {sql.TRIPS_CTE}, {sql.ZONE_SUMMARY_CTE}, {_MAP_ZONES}
SELECT locationid, shape_id, trip_count, {_colour_class_sql("trip_count")} AS demand_class,
       trip_count IS NULL AS is_missing
FROM map_zones LEFT JOIN zone_summary ON pulocationid = locationid"""


def _load_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.reproject_to_degrees(DataFolder(spark, data_dir).zone_shapes())
