"""Keys and geometry: surrogate keys, WKT points, outcome flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the values joined by '-'.

    NULL when any part is NULL, so a missing part never collides with a real
    value.
    """
    return F.md5(F.concat(*_interleave([_col(c).cast("string") for c in cols])))


def _interleave(parts):
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit("-"))
        out.append(p)
    return out


def coordinates_valid(lat, lon) -> Column:
    """Latitude within -90..90 and longitude within -180..180 (NaN fails)."""
    lat, lon = _col(lat), _col(lon)
    return (lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
            & ~F.isnan(lat) & ~F.isnan(lon))


def geo_point(lon, lat) -> Column:
    """WKT 'POINT(lon lat)' with six decimals; NULL when out of range."""
    lon, lat = _col(lon), _col(lat)

    def six(x: Column) -> Column:
        return x.cast("decimal(9,6)").cast("string")

    return F.when(coordinates_valid(lat, lon),
                  F.concat(F.lit("POINT("), six(lon), F.lit(" "), six(lat), F.lit(")")))


def yes_flag(c) -> Column:
    """True for exactly 'Yes', false for any other text, NULL stays NULL."""
    return _col(c) == F.lit("Yes")


def yes_no_value(c) -> Column:
    """1 for exactly 'Yes', 0 for exactly 'No', NULL for anything else."""
    c = _col(c)
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0))


def nonzero_flag(c) -> Column:
    """True for a non-zero number, false for zero, NULL for empty or non-numbers."""
    x = _col(c).try_cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x), x != 0)
