"""Decode geohashes to coordinates using integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash alphabet and the corresponding standard base-32 digits.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"
MAX_LENGTH = 12
AXIS_BITS = MAX_LENGTH * 5 // 2

# (shift, mask) pairs for deinterleaving. Each step doubles the width of the packed bit groups.
_PACKING_STEPS = (
    (1, 0x3333333333333333),
    (2, 0x0F0F0F0F0F0F0F0F),
    (4, 0x00FF00FF00FF00FF),
    (8, 0x0000FFFF0000FFFF),
    (16, 0x00000000FFFFFFFF),
)


def is_geohash(geohash: Column) -> Column:
    """Check whether a string consists of 1-12 lowercase geohash characters; null for null input."""
    return geohash.rlike(rf"\A[{ALPHABET}]{{1,{MAX_LENGTH}}}\z")


def latitude(geohash: Column) -> Column:
    """Return the latitude of the cell centre in degrees, or null for an invalid geohash."""
    return _decode_axis_centre(geohash, is_longitude=False) * 180 - 90


def longitude(geohash: Column) -> Column:
    """Return the longitude of the cell centre in degrees, or null for an invalid geohash."""
    return _decode_axis_centre(geohash, is_longitude=True) * 360 - 180


def truncate_geohash(geohash: Column, precision: int = 2) -> Column:
    """Return the geohash of the enclosing cell at the given precision."""
    return F.substring(geohash, 1, precision)


def _decode_axis_centre(geohash: Column, is_longitude: bool) -> Column:
    """Decode the cell centre on one axis, scaled to [0, 1]. The leading bit encodes longitude."""
    digits = F.rpad(F.translate(geohash, ALPHABET, BASE32_DIGITS), MAX_LENGTH, "0")
    interleaved = F.shiftright(F.conv(digits, 32, 10).cast("long"), int(is_longitude))
    lower_bound = _deinterleave_bits(interleaved) / 2.0**AXIS_BITS
    precision_bits = F.shiftright(F.length(geohash) * 5 + int(is_longitude), 1)
    return F.when(is_geohash(geohash), lower_bound + F.pow(0.5, precision_bits + 1))


def _deinterleave_bits(interleaved: Column) -> Column:
    bits = interleaved.bitwiseAND(0x5555555555555555)
    for shift, mask in _PACKING_STEPS:
        # Equivalent to bits | bits >> shift, but references bits only once, so the expression
        # tree does not double in size at each step.
        bits = F.shiftright(bits * (2**shift + 1), shift).bitwiseAND(mask)
    return bits
