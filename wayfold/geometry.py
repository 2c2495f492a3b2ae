"""Plain-Python value types for query parameters."""

from __future__ import annotations

import math
from dataclasses import dataclass


def _finite(value: float | None) -> bool:
    return value is not None and not (isinstance(value, float) and math.isnan(value))


@dataclass(frozen=True)
class Box:
    """A latitude/longitude rectangle in degrees, edges included.

    Fields are keyword-only so latitude and longitude cannot be swapped by
    position.  Reversed corners describe the same rectangle: ``sorted()``
    orders each pair.  There is no antimeridian wrap.
    """

    lat_min: float
    lon_min: float
    lat_max: float
    lon_max: float

    def __init__(self, *, lat_min: float, lon_min: float, lat_max: float, lon_max: float):
        object.__setattr__(self, "lat_min", lat_min)
        object.__setattr__(self, "lon_min", lon_min)
        object.__setattr__(self, "lat_max", lat_max)
        object.__setattr__(self, "lon_max", lon_max)

    def is_valid(self) -> bool:
        """True when every bound is a number other than NaN."""
        return all(_finite(v) for v in (self.lat_min, self.lon_min, self.lat_max, self.lon_max))

    def sorted(self) -> "Box":
        """The same rectangle with each bound pair in ascending order."""
        if not self.is_valid():
            raise ValueError(f"box bounds must be numbers, not null or NaN: {self}")
        return Box(
            lat_min=float(min(self.lat_min, self.lat_max)),
            lon_min=float(min(self.lon_min, self.lon_max)),
            lat_max=float(max(self.lat_min, self.lat_max)),
            lon_max=float(max(self.lon_min, self.lon_max)),
        )
