"""Stage reuse: finished matching stages are reused, changed ones rebuild with dependents."""

import os
import re

from transitscope.plans.pipeline import PipelineConfig, run_stages
from transitscope.plans.stages import StageStore


def test_reuse_and_rebuild(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    root = os.path.join(scratch, "stages")
    first = run_stages(spark, data, root)
    assert not any(s.reused for s in first.values())
    rows = sorted(tuple(r) for r in first["assignments"].read(spark).collect())

    second = run_stages(spark, data, root)
    assert all(s.reused for s in second.values())
    assert {k: s.path for k, s in second.items()} == {k: s.path for k, s in first.items()}

    third = run_stages(spark, data, root, PipelineConfig(radius_km=0.4))
    assert third["od"].reused and third["stations"].reused and third["ingest"].reused
    assert not third["assignments"].reused

    fourth = run_stages(spark, data, root)
    assert fourth["assignments"].reused and fourth["assignments"].path == first["assignments"].path
    assert sorted(tuple(r) for r in fourth["assignments"].read(spark).collect()) == rows


def test_unfinished_output_is_never_reused(spark, scratch):
    store = StageStore(spark, os.path.join(scratch, "store"))
    # A build folder with data but no marker, as a stopped run would leave it.
    spark.range(3).write.parquet(os.path.join(scratch, "store", "numbers", "build-0000000000000-stopped"))
    assert store.find("numbers", {"n": 5}, []) is None
    stage = store.materialize("numbers", {"n": 5}, lambda: spark.range(5))
    assert not stage.reused and stage.read(spark).count() == 5
    again = store.materialize("numbers", {"n": 5}, lambda: spark.range(99))
    assert again.reused and again.read(spark).count() == 5
    other = store.materialize("numbers", {"n": 6}, lambda: spark.range(6))
    assert not other.reused and other.read(spark).count() == 6


def test_ingest_stage_holds_trips_and_quarantine(spark, data_root, scratch):
    from transitscope import jobs
    from transitscope.plans.pipeline import quarantine_of, trips_of

    data = f"{data_root}/sf0.001"
    stages = run_stages(spark, data, os.path.join(scratch, "stages2"))
    trips = sorted(tuple(r) for r in trips_of(spark, stages["ingest"]).collect())
    assert trips == sorted(tuple(r) for r in jobs.pooled_trips(spark, data).collect())
    rejects = sorted(tuple(r) for r in quarantine_of(spark, stages["ingest"]).collect())
    assert rejects == sorted(tuple(r) for r in jobs.quarantine_rejects(spark, data).collect())


def test_finished_stage_needs_no_feeds(spark, data_root, scratch):
    from transitscope.plans.pipeline import materialized_od

    root = os.path.join(scratch, "od-only")
    first = materialized_od(spark, f"{data_root}/sf0.001", root)
    again = materialized_od(spark, os.path.join(scratch, "no such folder"), root)
    assert again.reused and again.path == first.path


def test_table_jobs_leave_finished_tables(spark, data_root):
    from transitscope import jobs

    data = f"{data_root}/sf0.001"
    for job in (jobs.build_points, jobs.build_od, jobs.build_stations, jobs.density, jobs.pooled_trips, jobs.quarantine_rejects, jobs.read_yellow):
        table = job(spark, data)
        folder = re.split("/source=|/part-", table.inputFiles()[0].removeprefix("file://"))[0]
        assert os.path.exists(os.path.join(folder, "_SUCCESS")), job.__name__
        assert table.count() > 0
