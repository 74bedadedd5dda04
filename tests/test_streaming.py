"""Streaming ingest equals the batch tables, also when stopped midway and restarted.

The feed lines are made up for the test."""

import os
import time

from transitscope.operators.trips import build_points, pooled_trips
from transitscope.sources.feeds import parse_feeds
from transitscope.streaming.ingest import read_density_snapshot, start_density, start_points_ingest

HEAD = "vendor_id,a,b,c,d,pickup_longitude,pickup_latitude,rate_code,e,dropoff_longitude,dropoff_latitude,f,g,h,i,j,k,l"


def _line(i):
    return f"V1,t0,t1,1,2,-73.{900 + i},40.{700 + i},1,N,-73.9{i % 10},40.8{i % 10},CRD,1,0,0,0,0,1"


def _land(spark, folder):
    files = []
    for f in range(4):
        name = f"yellow/2014-0{f + 1}.csv"
        rows = [(name, 1, HEAD)] + [(name, n + 2, _line(f * 10 + n)) for n in range(10)]
        rows.append((name, 12, "bad,line"))
        files.append(rows)
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1).write.parquet(
            os.path.join(folder, f"batch{k}"))
    every = [r for rows in files for r in rows]
    return spark.createDataFrame(every, "file_name string, line_no bigint, line string")


def _wait_for_batches(q, n, timeout=120):
    end = time.time() + timeout
    while time.time() < end:
        p = q.lastProgress
        if p is not None and p["batchId"] >= n - 1:
            return
        time.sleep(0.2)


def test_points_ingest_survives_restart(spark, scratch):
    landing = os.path.join(scratch, "landing", "yellow")
    lines = _land(spark, landing)
    # Each landed file is its own folder of one Parquet part; stream over all of them.
    feed = {"yellow": os.path.join(landing, "*")}
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    q = start_points_ingest(spark, feed, out, ckpt, available_now=False, files_per_trigger=1)
    _wait_for_batches(q, 2)
    q.stop()
    q = start_points_ingest(spark, feed, out, ckpt, available_now=True, files_per_trigger=1)
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in build_points(pooled_trips(parse_feeds({"yellow": lines}))).collect())
    assert got == want and len(got) > 0
