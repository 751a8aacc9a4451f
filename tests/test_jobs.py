"""Jobs that export: they write what they return, and fail without writing when there is nothing to export."""

from __future__ import annotations

import os

import pytest

from skyscan import jobs
from skyscan.schemas import SCHEMAS
from skyscan.sources.sinks import write_partitioned


@pytest.fixture()
def empty_folder(spark, scratch):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("name", ["signal_survey", "flight_survey", "survey_csv_export", "list_captures"])
def test_empty_input_fails(spark, empty_folder, name):
    with pytest.raises((ValueError, FileNotFoundError)):
        getattr(jobs, name)(spark, empty_folder)


@pytest.mark.parametrize("name", ["telemetry_to_nmea", "position_rejects", "packet_quarantine", "link_loss_stream",
                                  "telemetry_to_nmea_stream"])
def test_empty_results_are_empty_tables(spark, empty_folder, name):
    assert getattr(jobs, name)(spark, empty_folder).isEmpty()


def test_large_capture_is_written_by_several_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        write_partitioned(spark.range(200_000).selectExpr("id", "uuid() AS x", "'one' AS capture_id"), f"{scratch}/t")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(f"{scratch}/t/capture_id=one") if f.endswith(".parquet")]) > 1
