"""Web Mercator tile arithmetic for map clustering."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the square Web Mercator map, in degrees.
MERCATOR_MAX_LAT = 85.0511


def grid_width(zoom: int, cell_px: int) -> float:
    """Cells across the world map: 256 * 2^zoom pixels split into ``cell_px`` cells."""
    return 256.0 * (2**zoom) / cell_px


def mercator_cell_x(lon, width: float) -> Column:
    c = F.col(lon) if isinstance(lon, str) else lon
    return F.floor((c + 180.0) / 360.0 * F.lit(width)).cast("bigint")


def mercator_cell_y(lat, width: float) -> Column:
    c = F.col(lat) if isinstance(lat, str) else lat
    clamped = F.greatest(F.lit(-MERCATOR_MAX_LAT), F.least(F.lit(MERCATOR_MAX_LAT), c))
    y = (F.lit(1.0) - F.asinh(F.tan(F.radians(clamped))) / F.lit(math.pi)) / 2.0 * F.lit(width)
    return F.floor(y).cast("bigint")
