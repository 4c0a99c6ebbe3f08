"""Convert projected map coordinates to longitude and latitude.

The formulas are from Snyder, *Map Projections: A Working Manual* (USGS Professional Paper 1395,
1987): chapter 15 for the conic projection, and series 3-5 to compute latitude without iterating.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.numbers import finite_or_null


@dataclass(frozen=True)
class LambertConic:
    """A northern Lambert conformal conic projection with two standard parallels.

    Angles are in degrees, the semi-major axis is in metres, and the false origin is in map units.
    """

    semi_major_axis: float
    inverse_flattening: float
    parallels: tuple[float, float]
    origin_latitude: float
    central_meridian: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    metres_per_unit: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < min(self.parallels) < max(self.parallels) < 90:
            raise ValueError(
                "the standard parallels must be two different northern latitudes"
            )

    def polygons_to_degrees(self, polygons: Column | str) -> Column:
        """Convert every polygon ring to degrees, preserving nesting and order."""
        return F.transform(
            polygons, lambda polygon: F.transform(polygon, self.ring_to_degrees)
        )

    def ring_to_degrees(self, ring: Column) -> Column:
        """Convert ``[x, y]`` vertices to ``[longitude, latitude]``, with no datum shift.

        A vertex without two finite coordinates becomes two nulls. This uses two transforms because
        Spark does not eliminate common subexpressions inside a lambda, and the series references
        the conformal latitude five times.
        """
        return F.transform(
            F.transform(ring, self._on_sphere),
            lambda point: F.array(
                point["longitude"], self._latitude(point["conformal"])
            ),
        )

    @property
    def _eccentricity_squared(self) -> float:
        flattening = 1 / self.inverse_flattening
        return flattening * (2 - flattening)

    def _isometric(self, latitude: float) -> float:
        sine = math.sin(math.radians(latitude))
        eccentricity = self._eccentricity_squared**0.5
        return math.atanh(sine) - eccentricity * math.atanh(eccentricity * sine)

    def _parallel_radius(self, latitude: float) -> float:
        angle = math.radians(latitude)
        denominator = math.sqrt(1 - self._eccentricity_squared * math.sin(angle) ** 2)
        return (
            self.semi_major_axis / self.metres_per_unit * math.cos(angle) / denominator
        )

    def _on_sphere(self, vertex: Column) -> Column:
        """Return a vertex's longitude in degrees and its conformal latitude in radians."""
        lat1, lat2 = self.parallels
        n = math.log(self._parallel_radius(lat1) / self._parallel_radius(lat2)) / (
            self._isometric(lat2) - self._isometric(lat1)
        )
        rho_equator = (
            self._parallel_radius(lat1) / n * math.exp(n * self._isometric(lat1))
        )
        rho_origin = rho_equator * math.exp(-n * self._isometric(self.origin_latitude))

        east = finite_or_null(F.get(vertex, 0)) - self.false_easting
        south = rho_origin + self.false_northing - finite_or_null(F.get(vertex, 1))
        half_tangent = F.pow(F.hypot(east, south) / rho_equator, 1 / n)
        return F.struct(
            (F.degrees(F.atan2(east, south) / n) + self.central_meridian).alias(
                "longitude"
            ),
            (math.pi / 2 - 2 * F.atan(half_tangent)).alias("conformal"),
        )

    def _latitude(self, conformal: Column) -> Column:
        e2, e4, e6, e8 = (self._eccentricity_squared**power for power in (1, 2, 3, 4))
        series = {
            2: e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
            4: 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
            6: 7 * e6 / 120 + 81 * e8 / 1120,
            8: 4279 * e8 / 161280,
        }
        terms = (
            F.sin(conformal * multiple) * coeff for multiple, coeff in series.items()
        )
        return F.degrees(sum(terms, conformal))


# The projection of the zone shapes: GRS80 ellipsoid, coordinates in US survey feet.
EPSG_2263 = LambertConic(
    semi_major_axis=6378137.0,
    inverse_flattening=298.257222101,
    parallels=(40 + 40 / 60, 41 + 2 / 60),
    origin_latitude=40 + 10 / 60,
    central_meridian=-74.0,
    false_easting=984250.0,
    metres_per_unit=1200 / 3937,
)
