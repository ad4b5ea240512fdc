"""What one landed file costs: its rows are grouped where they were read."""

from __future__ import annotations

from types import SimpleNamespace
from tierflow.plans import ingest_jobs


def test_feeds_with_one_file_per_batch_run_side_by_side(spark, monkeypatch):
    steps = []

    class Query:
        def __init__(self, name):
            self.name = name
            steps.append(("start", name))

        def awaitTermination(self):
            steps.append(("wait", self.name))

    held = spark.createDataFrame([(0, "f.csv", 1)], "_batch_id int, file_name string, rows bigint")
    monkeypatch.setattr(ingest_jobs, "read_table", lambda *_: None)
    monkeypatch.setattr(ingest_jobs, "active_feed_ids", lambda _: ["a", "b"])
    monkeypatch.setattr(ingest_jobs, "ingest_job", lambda *args: SimpleNamespace(feed=SimpleNamespace(layer_base=args[-1])))
    monkeypatch.setattr(ingest_jobs, "start_ingest", lambda job, **_: Query(job.feed.layer_base))
    monkeypatch.setattr(ingest_jobs, "read_layer", lambda *_: held)
    found = ingest_jobs.rate_limited_ingest(spark, "tables", "land", "out")
    assert steps == [("start", "a"), ("start", "b"), ("wait", "a"), ("wait", "b")]
    assert sorted(map(tuple, found.collect())) == [("a", 0, "f.csv", 1), ("b", 0, "f.csv", 1)]
