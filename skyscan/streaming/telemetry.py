"""Telemetry streams: NMEA conversion with per-capture state, link-loss alerts, paced replay.

State is kept per ``capture_id`` with ``applyInPandasWithState`` and stored in
the query's checkpoint, so a stopped query resumes with the same heartbeat gate
and smoothed speed.  Each micro-batch's rows of one capture are sorted by
``seq``; a row whose ``seq`` is not above the last processed one changes
nothing and emits nothing.  No timeout is used: expiring the state would reset
the moving average and close the gate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyscan.functions.nmea import KNOTS_PER_MS
from skyscan.operators.telemetry import (
    HEARTBEAT, POSITION_FIELDS, POSITION_MESSAGE, SPEED_ALPHA, UNKNOWN_HEADING, ema_step,
)
from skyscan.plans.nmea import nmea_sentences
from skyscan.sources.tables import read_written

FIX_SCHEMA = ("capture_id string, seq long, ts_ms long, lat_deg double, lon_deg double, alt_m double, "
              "heading_deg double, speed_ms double, speed_ema double, knots double")
NMEA_STATE = "gate_open boolean, ema double, last_seq long"
ALERT_SCHEMA = "capture_id string, seq long, prev_seq long, gap_ms long"
HEARTBEAT_STATE = "last_hb_seq long, last_hb_ts long, last_seq long"


def _sorted_rows(batches: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frame = pd.concat(list(batches), ignore_index=True)
    return frame.sort_values("seq", kind="stable")


def _nmea_state_step(alpha: float):
    smooth = ema_step(alpha)

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (capture,) = key
        gate_open, ema, last_seq = state.get if state.exists else (False, 0.0, None)
        rows = _sorted_rows(batches)
        out = []
        for r in rows.itertuples(index=False):
            if last_seq is not None and r.seq <= last_seq:
                continue
            last_seq = int(r.seq)
            if r.msg_type == HEARTBEAT:
                gate_open = True
                continue
            if not gate_open or r.msg_type != POSITION_MESSAGE:
                continue
            fields = [getattr(r, c) for c in POSITION_FIELDS]
            if any(pd.isna(v) for v in fields):
                continue  # malformed: leaves the average unchanged
            lat, lon, rel_alt, hdg, vx, vy = (int(v) for v in fields)
            speed = math.sqrt(vx * vx + vy * vy) / 100.0
            ema = smooth(ema, speed)
            out.append((capture, last_seq, int(r.ts_ms), lat / 1e7, lon / 1e7, rel_alt / 1000.0,
                        0.0 if hdg == UNKNOWN_HEADING else hdg / 100.0, speed, ema, ema * KNOTS_PER_MS))
        state.update((gate_open, ema, last_seq))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in FIX_SCHEMA.split(", ")])
    return step


def smoothed_fix_stream(telemetry_stream: DataFrame, alpha: float = SPEED_ALPHA) -> DataFrame:
    """Gated, well-formed fixes with the smoothed speed, from a telemetry stream."""
    cols = ["capture_id", "seq", "ts_ms", "msg_type", *POSITION_FIELDS]
    # Messages of every type reach the state: a position below the last seq of any of them is late.
    return telemetry_stream.select(*cols).groupBy("capture_id").applyInPandasWithState(
        _nmea_state_step(alpha), FIX_SCHEMA, NMEA_STATE, "append", GroupStateTimeout.NoTimeout)


def nmea_sentence_stream(telemetry_stream: DataFrame, alpha: float = SPEED_ALPHA) -> DataFrame:
    """``capture_id, seq, pos, sentence`` as an append-only stream."""
    return nmea_sentences(smoothed_fix_stream(telemetry_stream, alpha))


def _write_sentence_epoch(output_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Each epoch goes to its own folder and is overwritten on replay, so a
        # retried micro-batch never writes a sentence twice.
        batch = batch.persist()
        (batch.repartition("capture_id").write.mode("overwrite").partitionBy("capture_id")
         .parquet(f"{output_path}/table/epoch={epoch_id}"))
        (batch.repartition("capture_id").sortWithinPartitions("capture_id", "seq", "pos")
         .select("capture_id", F.col("sentence").alias("line"))
         .write.mode("overwrite").option("lineSep", "\r\n").partitionBy("capture_id")
         .text(f"{output_path}/text/epoch={epoch_id}"))
        batch.unpersist()
    return write


def start_nmea_stream(telemetry_stream: DataFrame, output_path: str, checkpoint_path: str,
                      alpha: float = SPEED_ALPHA, trigger: dict | None = None):
    """Append sentences per micro-batch: CR LF text files per capture and a Parquet table.

    Text files hold the sentences of one capture in ``seq`` then ``pos`` order;
    the table keeps ``seq`` and ``pos`` for downstream jobs.
    """
    sentences = nmea_sentence_stream(telemetry_stream, alpha)
    writer = (sentences.writeStream.foreachBatch(_write_sentence_epoch(output_path))
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_nmea_stream_output(spark, output_path: str) -> DataFrame:
    """Sentences written so far by ``start_nmea_stream``."""
    return read_written(spark, f"{output_path}/table", "capture_id string, seq long, pos int, sentence string")


def _heartbeat_step(max_silence_ms: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (capture,) = key
        last_hb_seq, last_hb_ts, last_seq = state.get if state.exists else (None, None, None)
        rows = _sorted_rows(batches)
        out = []
        for r in rows.itertuples(index=False):
            if last_seq is not None and r.seq <= last_seq:
                continue
            last_seq = int(r.seq)
            if r.msg_type != HEARTBEAT:
                continue
            if last_hb_ts is not None and int(r.ts_ms) - last_hb_ts > max_silence_ms:
                out.append((capture, last_seq, last_hb_seq, int(r.ts_ms) - last_hb_ts))
            last_hb_seq, last_hb_ts = last_seq, int(r.ts_ms)
        state.update((last_hb_seq, last_hb_ts, last_seq))
        yield pd.DataFrame(out, columns=["capture_id", "seq", "prev_seq", "gap_ms"])
    return step


def link_loss_alerts(telemetry_stream: DataFrame, max_silence_ms: int = 3000) -> DataFrame:
    """Alerts when a capture's heartbeats are more than ``max_silence_ms`` apart.

    Only the heartbeats reach the state function; the state holds the last
    heartbeat and the last processed ``seq`` of each capture.
    """
    hb = telemetry_stream.where(F.col("msg_type") == HEARTBEAT).select("capture_id", "seq", "ts_ms", "msg_type")
    return hb.groupBy("capture_id").applyInPandasWithState(
        _heartbeat_step(max_silence_ms), ALERT_SCHEMA, HEARTBEAT_STATE, "append", GroupStateTimeout.NoTimeout)


def start_parquet_append(stream: DataFrame, output_path: str, checkpoint_path: str,
                         trigger: dict | None = None, partition: str | None = "capture_id"):
    """Append a stream to Parquet files (exactly once through the file sink's commit log)."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    if partition:
        writer = writer.partitionBy(partition)
    return writer.trigger(**(trigger or {"availableNow": True})).start(output_path)


def paced_positions(telemetry_stream: DataFrame) -> DataFrame:
    """Position messages of a telemetry stream, rows unchanged (pacing is set on the reader and trigger)."""
    return telemetry_stream.where(F.col("msg_type") == POSITION_MESSAGE)


def start_paced_replay(telemetry_stream: DataFrame, output_path: str, checkpoint_path: str,
                       interval: str = "1 second"):
    """Replay position messages at a fixed trigger interval; the reader limits files per trigger.

    Pacing delays rows; it never drops or samples them.
    """
    return start_parquet_append(paced_positions(telemetry_stream), output_path, checkpoint_path,
                                trigger={"processingTime": interval}, partition=None)
