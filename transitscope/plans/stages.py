"""Stage outputs that are reused only when finished and built with the same parameters.

Layout under a stage store's root::

    <root>/<stage>/build-<token>/        Parquet output of one build (with _SUCCESS)
    <root>/<stage>/_markers/<token>.json parameters, upstream tokens and output folder

A build writes into a new folder and publishes its marker (atomically, by rename) only
after Spark has committed the data. A stage is reused when a marker with equal parameters
and equal upstream tokens exists and its folder holds _SUCCESS. Because a stage's
parameters include the tokens of the builds it read, rebuilding a stage makes every stage
that depends on it rebuild as well. A run stopped at any point leaves at most an
unmarked folder, which is never read; the next run builds afresh, so outputs are neither
duplicated nor partial. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from transitscope import storage


@dataclass(frozen=True)
class Stage:
    name: str
    token: str
    path: str
    reused: bool

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


class StageStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self, name: str) -> list[dict]:
        folder = f"{self.root}/{name}/_markers"
        out = []
        for entry in storage.list_names(self.spark, folder):
            if entry.endswith(".json"):
                m = storage.read_json(self.spark, f"{folder}/{entry}")
                if m:
                    out.append(m)
        return sorted(out, key=lambda m: m.get("finished_at", 0), reverse=True)

    def find(self, name: str, params: dict, upstream: list[Stage]) -> Stage | None:
        """A finished build of `name` with these parameters and upstream builds, if any."""
        want = _canonical(params)
        ups = [u.token for u in upstream]
        for m in self._markers(name):
            if m.get("params") == want and m.get("upstream") == ups:
                if storage.exists(self.spark, f"{m['path']}/_SUCCESS"):
                    return Stage(name, m["token"], m["path"], True)
        return None

    def materialize(
        self,
        name: str,
        params: dict,
        build: Callable[[], DataFrame],
        upstream: list[Stage] | None = None,
        partition_by: list[str] | None = None,
    ) -> Stage:
        """Reuse a finished matching build of the stage, or build, write and mark it."""
        upstream = upstream or []
        found = self.find(name, params, upstream)
        if found is not None:
            return found
        token = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/build-{token}"
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        marker = {
            "stage": name,
            "token": token,
            "path": path,
            "params": _canonical(params),
            "upstream": [u.token for u in upstream],
            "finished_at": int(time.time() * 1000),
        }
        storage.write_json(self.spark, f"{self.root}/{name}/_markers/{token}.json", marker)
        return Stage(name, token, path, False)


def _canonical(params: dict) -> dict:
    return json.loads(json.dumps(params, sort_keys=True, default=str))
