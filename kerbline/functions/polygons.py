"""Planar geometry on shapes stored as nested arrays: polygon, ring, vertex, ``[x, y]``.

Each expression operates on a single row, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Net area up to this fraction of gross area is rounding error from holes cancelling exterior rings.
_ZERO_AREA_TOLERANCE = 1e-12


def is_drawable(polygons: Column) -> Column:
    """Check that no nested array is null or empty and that every vertex has both coordinates."""

    def is_non_empty_and_valid(
        items: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return (F.array_size(items) > 0) & F.forall(items, predicate)

    def is_point(vertex: Column) -> Column:
        return F.get(vertex, 0).isNotNull() & F.get(vertex, 1).isNotNull()

    is_valid = is_non_empty_and_valid(
        polygons,
        lambda rings: is_non_empty_and_valid(
            rings, lambda ring: is_non_empty_and_valid(ring, is_point)
        ),
    )
    return F.coalesce(is_valid, F.lit(False))


def vertices(polygons: Column) -> Column:
    """Flatten a shape into a single array of vertices, skipping null polygons and rings."""
    return F.flatten(F.array_compact(F.flatten(F.array_compact(polygons))))


def vertex_count(polygons: Column) -> Column:
    """Return the number of vertices, including closing vertices, or 0 for a null shape."""
    return F.coalesce(F.array_size(vertices(polygons)), F.lit(0)).cast("long")


def coordinates(polygons: Column, axis: int) -> Column:
    """Return the x (axis 0) or y (axis 1) coordinate of every vertex."""
    return F.transform(vertices(polygons), lambda vertex: F.get(vertex, axis))


def centroid(polygons: Column) -> Column:
    """Return the area-weighted centroid as a struct of ``x`` and ``y``.

    Each polygon's first ring adds area and its holes subtract area, regardless of winding order.
    The result is null if the shape contains a null or has no positive net area.
    """

    def add_ring(acc: Column, ring: Column) -> Column:
        sums = {name: acc[name] + ring[name] for name in ("area", "x", "y")}
        return _named_struct(**sums, gross=acc["gross"] + F.abs(ring["area"]))

    def to_centroid(acc: Column) -> Column:
        point = _named_struct(x=acc["x"] / acc["area"], y=acc["y"] / acc["area"])
        return F.when(acc["area"] > acc["gross"] * _ZERO_AREA_TOLERANCE, point)

    moments = F.flatten(
        F.transform(polygons, lambda polygon: F.transform(polygon, _ring_moments))
    )
    return F.aggregate(
        moments, _zero_struct("area", "x", "y", "gross"), add_ring, to_centroid
    )


def _ring_moments(ring: Column, ring_no: Column) -> Column:
    """Return a ring's area and its first moments ``x`` and ``y``, all negated for a hole.

    The shoelace formula is applied relative to the first vertex. This preserves precision for
    small rings far from the origin and makes the closing edge's term zero, so open rings work too.
    """
    x0, y0 = (F.coalesce(F.get(F.get(ring, 0), axis), F.lit(0.0)) for axis in (0, 1))

    def add_edge(acc: Column, vertex: Column) -> Column:
        x = F.get(vertex, 0) - x0
        y = F.get(vertex, 1) - y0
        triangle_area = (acc["last_x"] * y - x * acc["last_y"]) / 2
        return _named_struct(
            last_x=x,
            last_y=y,
            area=acc["area"] + triangle_area,
            x=acc["x"] + triangle_area * (acc["last_x"] + x) / 3,
            y=acc["y"] + triangle_area * (acc["last_y"] + y) / 3,
        )

    def to_signed_moments(acc: Column) -> Column:
        sign = F.signum(acc["area"]) * F.when(ring_no == 0, 1).otherwise(-1)
        return _named_struct(
            area=sign * acc["area"],
            x=sign * (acc["x"] + x0 * acc["area"]),
            y=sign * (acc["y"] + y0 * acc["area"]),
        )

    return F.aggregate(
        ring,
        _zero_struct("last_x", "last_y", "area", "x", "y"),
        add_edge,
        to_signed_moments,
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _zero_struct(*field_names: str) -> Column:
    return _named_struct(**dict.fromkeys(field_names, F.lit(0.0)))
