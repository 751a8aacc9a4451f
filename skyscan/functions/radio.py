"""Wi-Fi band rules and transmitter labels, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wi-Fi channel plan used by the survey, in kHz: (band, first kHz, last kHz,
# kHz of channel 0).  Bounds are inclusive; channel = floor((f - base) / 5000).
BANDS = [
    ("2.4", 2412000, 2472000, 2407000),
    ("5", 5180000, 5825000, 5000000),
    ("6", 5955000, 7115000, 5950000),
]
UNMAPPED = "unmapped"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wifi_channel(freq_khz) -> Column:
    """Channel number of a frequency in kHz; null outside the three bands or for null."""
    f = _col(freq_khz).cast("double")
    expr = None
    for _, lo, hi, base in BANDS:
        ch = F.floor((f - F.lit(float(base))) / F.lit(5000.0)).cast("int")
        cond = (f >= F.lit(float(lo))) & (f <= F.lit(float(hi)))
        expr = F.when(cond, ch) if expr is None else expr.when(cond, ch)
    return expr


def wifi_band(freq_khz) -> Column:
    """Band name ``2.4``, ``5`` or ``6``; ``unmapped`` for anything else, null included."""
    f = _col(freq_khz).cast("double")
    expr = None
    for name, lo, hi, _ in BANDS:
        cond = (f >= F.lit(float(lo))) & (f <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNMAPPED))


def channel_text(channel) -> Column:
    """Channel as decimal text, ``NaN`` when unmapped."""
    return F.coalesce(_col(channel).cast("string"), F.lit("NaN"))


def mhz_text(freq_khz) -> Column:
    """kHz / 1000 as the shortest round-tripping decimal with a fraction digit.

    ``2412000`` gives ``2412.0`` and ``2467500`` gives ``2467.5``; null gives
    ``nan``.  Values outside [1e-3, 1e7) print without an exponent.
    """
    mhz = _col(freq_khz).cast("double") / F.lit(1000.0)
    text = mhz.cast("string")
    plain = F.regexp_replace(
        mhz.try_cast("decimal(38,18)").cast("string"), r"(\.\d*?)0+$", "$1"
    )
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return (
        F.when(mhz.isNull(), F.lit("nan"))
        .when(F.isnan(mhz), F.lit("nan"))
        .when(text.contains("E") & plain.isNotNull(), plain)
        .otherwise(text)
    )


def signal_label(name, mac, freq_khz) -> Column:
    """``<name> [<mac>]  @ CH<channel> (<MHz>MHz)``, with two spaces before ``@``."""
    return F.concat(
        F.coalesce(_col(name), F.lit("NaN")),
        F.lit(" ["),
        _col(mac),
        F.lit("]  @ CH"),
        channel_text(wifi_channel(freq_khz)),
        F.lit(" ("),
        mhz_text(freq_khz),
        F.lit("MHz)"),
    )
