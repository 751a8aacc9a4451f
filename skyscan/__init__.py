"""skyscan: Spark-native processing of airborne Wi-Fi surveys.

A drone carries a Wi-Fi sniffer that is fed positions by a bridge reading the
flight controller's telemetry.  This package turns the landed packet logs,
device records and telemetry of any number of flights into per-second
position tracks, per-transmitter signal tables, geotagged packets and NMEA
sentences, as lazy DataFrame transformations keyed by ``capture_id``.
"""

from skyscan.session import prepare_session, work_dir

__all__ = ["prepare_session", "work_dir"]
