"""Geohash as a column expression (base-32, longitude bit first)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .stats import col_

# The standard geohash alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _cell_index(value: Column, lo: float, span: float, bits: int) -> Column:
    # Bisection keeps the upper half when value > mid; the cell index is ceil(x * 2^bits) - 1.
    scaled = F.ceil((value - F.lit(lo)) / F.lit(span) * F.lit(float(2 ** bits))) - 1
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(2 ** bits - 1)).cast("long")


def geohash(lat, lon, precision: int = 8) -> Column:
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    lon_idx = _cell_index(col_(lon).cast("double"), -180.0, 360.0, lon_bits)
    lat_idx = _cell_index(col_(lat).cast("double"), -90.0, 180.0, lat_bits)
    chars = []
    for c in range(precision):
        value = F.lit(0).cast("long")
        for j in range(5):
            b = 5 * c + j
            if b % 2 == 0:
                src, shift = lon_idx, lon_bits - 1 - b // 2
            else:
                src, shift = lat_idx, lat_bits - 1 - b // 2
            bit = F.shiftright(src, shift).bitwiseAND(F.lit(1))
            value = value + F.shiftleft(bit, 4 - j)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (value + 1).cast("int"), 1))
    return F.concat(*chars)
