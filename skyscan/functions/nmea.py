"""NMEA 0183 GGA and RMC sentence text, as native column expressions.

Decimal text is the exact binary double correctly rounded with ties to even,
which SQL ``format_number`` with a ``0.0…`` pattern does; the integer part is
never grouped and never padded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyscan.functions.timefmt import epoch_seconds_of_ms, utc_ddmmyy, utc_hms

# Constant GGA fields the bridge sends: fix quality 1, 8 satellites,
# horizontal dilution 0.9, geoid separation 0.0 m.
GGA_FIX_FIELDS = "1,08,0.9"
GGA_GEOID_FIELDS = "M,0.0,M,,"
KNOTS_PER_MS = 1.94384  # knots per metre per second, as the bridge uses it


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_knots(speed_ms) -> Column:
    """Metres per second to knots with the bridge's constant."""
    return _col(speed_ms) * F.lit(KNOTS_PER_MS)


def decimal_text(x, decimals: int) -> Column:
    """``x`` rounded to ``decimals`` digits, ties to even on the binary value."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", _col(x), F.lit(pattern))


def coordinate_text(deg) -> Column:
    """Absolute degrees with five decimals, unpadded.

    Below 1e-5 the pattern formatter rounds a value of exactly 5e-06 (a raw
    coordinate of 50) down although its binary value lies above the tie, so that
    range is decided directly.
    """
    a = F.abs(_col(deg))
    return (
        F.when(a < F.lit(1e-5), F.when(a >= F.lit(5e-6), F.lit("0.00001")).otherwise(F.lit("0.00000")))
        .otherwise(decimal_text(a, 5))
    )


def hemisphere(deg, positive: str, negative: str) -> Column:
    return F.when(_col(deg) >= F.lit(0.0), F.lit(positive)).otherwise(F.lit(negative))


def nmea_checksum(body) -> Column:
    """XOR of the characters of a sentence body (without ``$``), as two upper-case hex digits."""
    chars = F.split(_col(body), "")
    xor = F.aggregate(chars, F.lit(0), lambda acc, c: acc.bitwiseXOR(F.ascii(c)))
    return F.lpad(F.upper(F.hex(xor)), 2, "0")


def with_checksum(body) -> Column:
    b = _col(body)
    return F.concat(F.lit("$"), b, F.lit("*"), nmea_checksum(b))


def gga_body(ts_ms, lat_deg, lon_deg, alt_m) -> Column:
    hhmmss = utc_hms(epoch_seconds_of_ms(ts_ms), sep="")
    return F.concat_ws(
        ",",
        F.lit("GPGGA"), hhmmss,
        coordinate_text(lat_deg), hemisphere(lat_deg, "N", "S"),
        coordinate_text(lon_deg), hemisphere(lon_deg, "E", "W"),
        F.lit(GGA_FIX_FIELDS), decimal_text(alt_m, 1), F.lit(GGA_GEOID_FIELDS),
    )


def rmc_body(ts_ms, lat_deg, lon_deg, knots, heading_deg) -> Column:
    sec = epoch_seconds_of_ms(ts_ms)
    return F.concat_ws(
        ",",
        F.lit("GPRMC"), utc_hms(sec, sep=""), F.lit("A"),
        coordinate_text(lat_deg), hemisphere(lat_deg, "N", "S"),
        coordinate_text(lon_deg), hemisphere(lon_deg, "E", "W"),
        decimal_text(knots, 1), decimal_text(heading_deg, 1),
        utc_ddmmyy(sec), F.lit(""), F.lit(""), F.lit("A"),
    )
