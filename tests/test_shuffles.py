"""Steps that group packets again share the shuffle that removed repeated packets; tasks get small pieces."""

from __future__ import annotations

import os

import pytest

from skyscan.plans.activity import channel_occupancy
from skyscan.plans.quality import packet_quality
from skyscan.plans.transmitters import transmitter_stats
from skyscan.schemas import PACKETS
from skyscan.sources.landing import land_packets


@pytest.fixture()
def packets(spark):
    # Made-up packets of two flights, each packet twice.
    rows = [(f"flight-{i % 2}", i, 1000 + i // 10, f"AA:{i % 3}", 2412000.0, -40 - i % 7, None, None, None, None) for i in range(200)]
    return spark.createDataFrame(rows + rows, PACKETS)


@pytest.mark.parametrize("query, shuffles", [(transmitter_stats, 3), (channel_occupancy, 3)])
def test_counts_share_the_shuffle_of_distinct_packets(packets, query, shuffles):
    result = query(packets)
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == shuffles
    assert sum(r.packets for r in result.collect()) == 200


def test_quality_shuffles_packets_by_their_blocks_only(packets):
    plan = packet_quality(packets)._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "packet_id" in line]
    assert not wide
    assert {(r.rows, r.repeated) for r in packet_quality(packets).collect()} == {(200, 100)}


def test_landed_flight_lies_in_one_file(spark, packets, scratch):
    packets.repartition(5).write.parquet(f"{scratch}/raw")
    assert land_packets(spark, f"{scratch}/raw", f"{scratch}/landed").count() == 200
    for flight in ("flight-0", "flight-1"):
        assert len([f for f in os.listdir(f"{scratch}/landed/capture_id={flight}") if f.endswith(".parquet")]) == 1


def test_tasks_get_small_pieces(spark):
    assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) <= 32 << 20
    assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")) <= 16 << 20
