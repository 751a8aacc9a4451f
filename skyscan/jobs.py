"""Runnable jobs: each reads the tables of a survey folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per table (``packets.parquet``, ``devices.parquet``,
``telemetry.parquet``, ``capture_files.parquet``).  Batch jobs return lazy
DataFrames.  Jobs whose result only exists in a sink (streams, merges,
landings) run to completion below ``spark.checkpoint.dir`` and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyscan.operators import names as _names
from skyscan.operators import packets as _packets
from skyscan.operators import signals as _signals
from skyscan.operators import telemetry as _telemetry
from skyscan.operators import track as _track
from skyscan.operators.packets import require_packets
from skyscan.plans import activity as _activity
from skyscan.plans import flight as _flight
from skyscan.plans import models as _models
from skyscan.plans import nmea as _nmea
from skyscan.plans import quality as _quality
from skyscan.plans import revisits as _revisits
from skyscan.plans import security as _security
from skyscan.plans import survey as _survey
from skyscan.plans import transmitters as _tx
from skyscan.session import checkpoint_root, prepare_session, work_dir
from skyscan.sources import captures as _captures
from skyscan.sources import landing as _landing
from skyscan.sources.kismet import read_capture_table
from skyscan.sources.sinks import write_partitioned, write_sentences, write_survey_csv
from skyscan.sources.tables import load, read_table, read_written, table_path
from skyscan.streaming import packets as _pstream
from skyscan.streaming import telemetry as _tstream
from skyscan.streaming.geotag import read_geotags, run_geotag_stream
from skyscan.streaming.lost_links import read_lost_links, start_last_signs


def _load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return load(spark, folder, *names)


def _one(spark, folder, name):
    return _load(spark, folder, name)[0]


def _exported(result: DataFrame, name: str) -> DataFrame:
    """Write a result partitioned by capture and return the written table."""
    path = work_dir(result.sparkSession, name)
    write_partitioned(result, path)
    return read_written(result.sparkSession, path, result.schema)


# ---- survey -------------------------------------------------------------

def signal_survey(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    require_packets(p)
    return _exported(_survey.signal_survey(p, d), "signal_survey")


def survey_capture_files(spark, path):
    """The signal survey straight from the sniffer's SQLite capture files below ``path``.

    The packets are read once, before anything is written: a capture whose packets cannot
    be read ends the job, one whose devices cannot be read gets the names NaN.
    """
    checkpoint_root(prepare_session(spark))
    p = read_capture_table(spark, path, "packets").checkpoint()
    require_packets(p)
    return _exported(_survey.signal_survey(p, read_capture_table(spark, path, "devices")), "capture_file_survey")


def clean_packets(spark, folder):
    return _packets.clean_packets(_one(spark, folder, "packets"))


def device_names(spark, folder):
    return _names.device_names(_one(spark, folder, "devices"))


def position_per_second(spark, folder):
    return _track.position_per_second(_one(spark, folder, "packets"))


def track(spark, folder):
    return _track.track(_one(spark, folder, "packets"))


def peak_signal(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _signals.peak_signal(p, _names.device_names(d))


def wifi_channel_map(spark, folder):
    return _activity.wifi_channel_map(_one(spark, folder, "packets"))


def label_catalog(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _signals.label_catalog(p, _names.device_names(d))


def signal_matrix(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _signals.signal_matrix(_signals.peak_signal(p, _names.device_names(d)))


def survey_csv_export(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    require_packets(p)
    partials = _exported(_signals.survey_partials(p), "survey_partials")  # the only pass over the packets
    lines = _exported(_survey.survey_csv_lines(partials, d), "survey_csv_lines")
    write_survey_csv(lines, work_dir(spark, "survey_csv"))
    return lines


def capture_summary(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _survey.capture_summary(p, d)


def list_captures(spark, folder):
    return _captures.require_captures(_captures.list_captures(_one(spark, folder, "capture_files")))


def packet_quarantine(spark, folder):
    return _exported(_packets.packet_quarantine(_one(spark, folder, "packets")), "packet_quarantine")


def device_blob_quarantine(spark, folder):
    return _exported(_names.device_blob_quarantine(_one(spark, folder, "devices")), "device_blob_quarantine")


def device_name_conflicts(spark, folder):
    return _names.device_name_conflicts(_one(spark, folder, "devices"))


# ---- telemetry ----------------------------------------------------------

def after_first_heartbeat(spark, folder):
    t = _one(spark, folder, "telemetry")
    return _telemetry.after_first_heartbeat(_telemetry.distinct_messages(t))


def decode_positions(spark, folder):
    return _telemetry.decode_positions(_one(spark, folder, "telemetry"))


def position_rejects(spark, folder):
    return _exported(_telemetry.position_rejects(_one(spark, folder, "telemetry")), "position_rejects")


def smoothed_speed(spark, folder):
    return _telemetry.smoothed_speed(_one(spark, folder, "telemetry"))


def telemetry_to_nmea(spark, folder):
    sentences = _exported(_nmea.telemetry_to_nmea(_one(spark, folder, "telemetry")), "nmea")
    write_sentences(sentences, work_dir(spark, "nmea_text"))
    return sentences


def telemetry_message_mix(spark, folder):
    return _quality.telemetry_message_mix(_one(spark, folder, "telemetry"))


def telemetry_quality(spark, folder):
    return _quality.telemetry_quality(_one(spark, folder, "telemetry"))


def telemetry_gaps(spark, folder):
    return _quality.telemetry_gaps(_one(spark, folder, "telemetry"))


def heartbeat_gaps(spark, folder):
    return _quality.heartbeat_gaps(_one(spark, folder, "telemetry"))


def position_rate_check(spark, folder):
    return _quality.position_rate_check(_one(spark, folder, "telemetry"))


def flight_summary(spark, folder):
    return _quality.flight_summary(_one(spark, folder, "telemetry"))


def flight_segments(spark, folder):
    return _quality.flight_segments(_one(spark, folder, "telemetry"))


def speed_per_second(spark, folder):
    return _quality.speed_per_second(_one(spark, folder, "telemetry"))


# ---- geotagging ---------------------------------------------------------

def geotag_packets(spark, folder):
    p, t = _load(spark, folder, "packets", "telemetry")
    return _flight.geotag_packets(p, t)


def flight_survey(spark, folder):
    p, d, t = _load(spark, folder, "packets", "devices", "telemetry")
    require_packets(p)
    return _exported(_flight.flight_survey(p, d, t), "flight_survey")


def packet_position_drift(spark, folder):
    p, t = _load(spark, folder, "packets", "telemetry")
    return _flight.packet_position_drift(p, t)


def capture_time_bounds(spark, folder):
    p, t = _load(spark, folder, "packets", "telemetry")
    return _flight.capture_time_bounds(p, t)


def airborne_signal_comparison(spark, folder):
    p, d, t = _load(spark, folder, "packets", "devices", "telemetry")
    return _flight.airborne_signal_comparison(p, d, t)


def coverage_grid_all_flights(spark, folder):
    p, d, t = _load(spark, folder, "packets", "devices", "telemetry")
    return _flight.coverage_grid_all_flights(p, d, t)


def transmitter_weighted_centroid(spark, folder):
    p, d, t = _load(spark, folder, "packets", "devices", "telemetry")
    return _flight.transmitter_weighted_centroid(p, d, t)


# ---- packet-log analyses ------------------------------------------------

def packet_quality(spark, folder):
    return _quality.packet_quality(_one(spark, folder, "packets"))


def gps_lock_delay(spark, folder):
    return _quality.gps_lock_delay(_one(spark, folder, "packets"))


def track_gaps(spark, folder):
    return _track.track_gaps(_one(spark, folder, "packets"))


def dense_track(spark, folder):
    return _track.dense_track(_one(spark, folder, "packets"))


def capture_activity_minutes(spark, folder):
    return _activity.capture_activity_minutes(_one(spark, folder, "packets"))


def channel_occupancy(spark, folder):
    return _activity.channel_occupancy(_one(spark, folder, "packets"))


def daily_rollup(spark, folder):
    return _activity.daily_rollup(_one(spark, folder, "packets"))


def distinct_transmitters_approx(spark, folder):
    return _activity.distinct_transmitters_approx(_one(spark, folder, "packets"))


def signal_quantiles_approx(spark, folder):
    return _activity.signal_quantiles_approx(_one(spark, folder, "packets"))


def heavy_transmitters_approx(spark, folder):
    return _activity.heavy_transmitters_approx(_one(spark, folder, "packets"))


def coverage_grid(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _activity.coverage_grid(p, d)


def altitude_signal_profile(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _activity.altitude_signal_profile(p, d)


def transmitter_stats(spark, folder):
    return _tx.transmitter_stats(_one(spark, folder, "packets"))


def top_transmitters(spark, folder):
    return _tx.top_transmitters(_one(spark, folder, "packets"))


def unnamed_transmitters(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _tx.unnamed_transmitters(p, d)


def cross_capture_transmitters(spark, folder):
    return _tx.cross_capture_transmitters(_one(spark, folder, "packets"))


def repaired_positions(spark, folder):
    p, t = _load(spark, folder, "packets", "telemetry")
    return _flight.repaired_positions(p, t)


def revisit_changes(spark, folder):
    p, d, t = _load(spark, folder, "packets", "devices", "telemetry")
    return _revisits.revisit_changes(p, d, t)


def network_security_audit(spark, folder):
    d, p = _load(spark, folder, "devices", "packets")
    return _security.network_security_audit(d, p)


def new_transmitters(spark, folder):
    return _tx.new_transmitters(_one(spark, folder, "packets"))


def multi_frequency_transmitters(spark, folder):
    return _tx.multi_frequency_transmitters(_one(spark, folder, "packets"))


def transmitter_sessions(spark, folder):
    return _tx.transmitter_sessions(_one(spark, folder, "packets"))


def co_visibility_components(spark, folder):
    from skyscan.plans.covisibility import co_visibility_components as components
    return components(_one(spark, folder, "packets"))


def transmitter_strongest_position(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _tx.transmitter_strongest_position(p, d)


def strongest_per_second(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _tx.strongest_per_second(p, d)


def signal_jumps(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _tx.signal_jumps(p, d)


def signal_outliers(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _tx.signal_outliers(p, d)


def sliding_signal_mean(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _tx.sliding_signal_mean(p, d)


def label_presence_ratio(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _tx.label_presence_ratio(p, d)


def shared_second_sightings(spark, folder):
    return _tx.shared_second_sightings(_one(spark, folder, "packets"))


def overlapping_captures(spark, folder):
    return _tx.overlapping_captures(_one(spark, folder, "packets"))


# ---- models -------------------------------------------------------------

def path_loss_fit(spark, folder):
    p, d, t = _load(spark, folder, "packets", "devices", "telemetry")
    return _models.path_loss_fit(p, d, t)


def transmitter_multilateration(spark, folder):
    p, d, t = _load(spark, folder, "packets", "devices", "telemetry")
    return _models.transmitter_multilateration(p, d, t)


def coverage_interpolation(spark, folder):
    p, d, t = _load(spark, folder, "packets", "devices", "telemetry")
    return _models.coverage_interpolation(p, d, t)


def rf_fingerprint_clusters(spark, folder):
    p, d = _load(spark, folder, "packets", "devices")
    return _models.rf_fingerprint_clusters(p, d)


# ---- landing and table maintenance ---------------------------------------

def land_packets(spark, folder):
    prepare_session(spark)
    return _landing.land_packets(spark, table_path(folder, "packets"), work_dir(spark, "land_packets"))


def land_devices(spark, folder):
    prepare_session(spark)
    return _landing.land_devices(spark, table_path(folder, "devices"), work_dir(spark, "land_devices"))


def land_telemetry(spark, folder):
    prepare_session(spark)
    return _landing.land_telemetry(spark, table_path(folder, "telemetry"), work_dir(spark, "land_telemetry"))


# ---- streams ------------------------------------------------------------

# Every micro-batch has a fixed cost for its state and commits, so small files are taken in together.
MICRO_BATCH_BYTES = 128 << 20


def _stream(spark, folder, name, **limits):
    prepare_session(spark)
    limits = limits or {"max_bytes_per_trigger": MICRO_BATCH_BYTES}
    return read_table(spark, table_path(folder, name), name, streaming=True, **limits)


def _known_names(spark, folder):
    """The device names as the stream starts, written once for all its micro-batches."""
    names = _names.device_names(_one(spark, folder, "devices"))
    path = work_dir(spark, "device_names")
    names.write.parquet(path)
    return read_written(spark, path, names.schema)


def telemetry_to_nmea_stream(spark, folder):
    out = work_dir(spark, "nmea_stream")
    q = _tstream.start_nmea_stream(_stream(spark, folder, "telemetry"), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return _tstream.read_nmea_stream_output(spark, out)


def link_loss_stream(spark, folder):
    out = work_dir(spark, "link_loss")
    alerts = _tstream.link_loss_alerts(_stream(spark, folder, "telemetry"))
    q = _tstream.start_parquet_append(alerts, f"{out}/alerts", f"{out}/_checkpoint")
    q.awaitTermination()
    return read_written(spark, f"{out}/alerts", _tstream.ALERT_SCHEMA)


def lost_link_stream(spark, folder):
    out = work_dir(spark, "lost_links")
    start_last_signs(_stream(spark, folder, "telemetry"), f"{out}/signs", f"{out}/_checkpoint").awaitTermination()
    return read_lost_links(spark, f"{out}/signs")


def paced_telemetry_replay(spark, folder):
    out = work_dir(spark, "paced_replay")
    q = _tstream.start_paced_replay(_stream(spark, folder, "telemetry", max_files_per_trigger=1), f"{out}/rows", f"{out}/_checkpoint",
                                    interval="100 milliseconds")
    q.processAllAvailable()
    q.stop()
    return spark.read.schema(read_table(spark, table_path(folder, "telemetry"), "telemetry").schema).parquet(
        f"{out}/rows")


def _survey_stream(spark, folder, outputs):
    p = _stream(spark, folder, "packets")
    # A track has no labels, so it needs no device names.
    names = None if outputs == ("track",) else _known_names(spark, folder)
    out = work_dir(spark, "survey_stream")
    q = _pstream.start_survey_stream(spark, p, names, out, f"{out}/_checkpoint", outputs=outputs)
    q.awaitTermination()
    return out


def peak_signal_stream(spark, folder):
    return _pstream.read_stream_table(spark, _survey_stream(spark, folder, ("peak_signal",)), "peak_signal")


def track_stream(spark, folder):
    return _pstream.read_stream_table(spark, _survey_stream(spark, folder, ("track",)), "track")


def signal_survey_stream(spark, folder):
    return _pstream.read_stream_table(spark, _survey_stream(spark, folder, ("survey",)), "survey")


def capture_progress_stream(spark, folder):
    out = work_dir(spark, "progress")
    q = _pstream.start_progress_stream(spark, _stream(spark, folder, "packets"), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return _pstream.read_progress_board(spark, out)


def peak_signal_watermarked_stream(spark, folder):
    names = _known_names(spark, folder)
    out = work_dir(spark, "watermarked_peaks")
    q = _pstream.start_watermarked_peaks(_stream(spark, folder, "packets"), names, f"{out}/rows",
                                         f"{out}/_checkpoint")
    q.awaitTermination()
    return _pstream.read_peaks(spark, f"{out}/rows")


def geotag_stream(spark, folder):
    out = work_dir(spark, "geotag_stream")
    run_geotag_stream(_stream(spark, folder, "packets"), _stream(spark, folder, "telemetry"), out)
    return read_geotags(spark, out)


def capture_inventory(spark, folder):
    f, p, d, t = _load(spark, folder, "capture_files", "packets", "devices", "telemetry")
    return _quality.capture_inventory(f, p, d, t)
