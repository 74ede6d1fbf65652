"""Streaming jobs on arrivals built here: late pages revise results, copies count once, restarts resume."""

from __future__ import annotations

import datetime
import tempfile

from fixtures import PAGE_SCHEMA

from tallyspark.plans.outcomes.jobs import outcome_metric_rows
from tallyspark.sources.streams import parquet_stream
from tallyspark.streaming.outcomes import read_metrics, stream_outcome_metrics
from tallyspark.streaming.pages import ingest_pages

DAY = datetime.timedelta(days=1)
T0 = datetime.datetime(2024, 3, 1)

# Made-up report pages.  Page 1 of report b arrives days late and holds the
# trigger text on a lower page than the one that fired before it arrived.
TITLE = "B.C. Baccalaureate Outcomes\nAldermoor University\n14.0101: Engineering, general"
RESPONSE = [[["Survey Response Rate:", None, None], ["Cohort", "120", None], ["Respondents", "48", "40%"]]]
SATISFIED = [[["Program Satisfaction:", None, None], ["A", "1", "10%"], ["B", "2", "20%"], ["C", "3", "30%"], ["D", "4", "40%"]]]
SATISFIED_LATE = [[["Program Satisfaction:", None, None], ["A", "5", "50%"], ["B", "6", "10%"], ["C", "7", "20%"], ["D", "8", "20%"]]]
WAVES = [
    [("a.pdf", 0, TITLE, RESPONSE, T0), ("a.pdf", 1, "Program Satisfaction", SATISFIED, T0),
     ("b.pdf", 0, TITLE, RESPONSE, T0), ("b.pdf", 2, "Program Satisfaction", SATISFIED, T0)],
    [("a.pdf", 1, "Program Satisfaction", SATISFIED, T0), ("c.pdf", 0, TITLE, RESPONSE, T0 + DAY)],
    [("b.pdf", 1, "Program Satisfaction", SATISFIED_LATE, T0 + 3 * DAY)],
]


def _run_waves(spark, start):
    folder = tempfile.mkdtemp(prefix="run-arrivals-")
    for i, wave in enumerate(WAVES):
        spark.createDataFrame(wave, PAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival-{i}")
        start(parquet_stream(spark, f"{folder}/arrival-*")).awaitTermination()


def _all_pages(spark):
    return spark.createDataFrame([p for wave in WAVES for p in wave], PAGE_SCHEMA)


def test_ingest_pages_once_each_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-ingest-")
    _run_waves(spark, lambda s: ingest_pages(s, f"{base}/pages", f"{base}/checkpoint"))
    got = sorted((r.src, r.page_idx) for r in spark.read.parquet(f"{base}/pages").collect())
    assert got == [("a.pdf", 0), ("a.pdf", 1), ("b.pdf", 0), ("b.pdf", 1), ("b.pdf", 2), ("c.pdf", 0)]


def test_stream_metrics_revised_by_late_page(spark, medium_dir):
    specs = spark.read.parquet(f"{medium_dir}/extract_specs.parquet")
    base = tempfile.mkdtemp(prefix="run-metrics-")
    _run_waves(
        spark,
        lambda s: stream_outcome_metrics(s, specs, f"{base}/pages", f"{base}/metrics", f"{base}/checkpoint"),
    )
    got = sorted(tuple(r) for r in read_metrics(spark, f"{base}/metrics").collect())
    want = sorted(tuple(r) for r in outcome_metric_rows(_all_pages(spark), specs).collect())
    assert got == want
    late = {r.label: r.value for r in read_metrics(spark, f"{base}/metrics").collect() if r.src == "b.pdf" and r.view == "satisfaction"}
    assert late == {"A": 50.0, "B": 10.0, "C": 20.0, "D": 20.0}


REQ_SCHEMA = (
    "request_id long, snapshot_id long, category string, view string, keyword string, "
    "requested_at timestamp, received_at timestamp"
)


def test_stream_requests_answered_once(spark, small_dir):
    from tallyspark.plans.views.jobs import answer_requests
    from tallyspark.streaming.requests import read_answers, serve_requests

    rows = spark.read.parquet(f"{small_dir}/view_rows.parquet")
    catalog = spark.read.parquet(f"{small_dir}/view_catalog.parquet")
    snap = catalog.first().snapshot_id
    # Made-up request log rows: a repeat in a later file and one row logged days late.
    r1 = (1, snap, "programs", None, "econ", T0, T0)
    r2 = (2, snap, "faculty", "total-count", "a", T0, T0)
    r3 = (3, snap, "nope", None, None, T0, T0 + DAY)
    r4 = (4, snap, "age", "age-count", "1", T0, T0 + 4 * DAY)
    waves = [[r1, r2], [r2, r3], [r4]]
    folder = tempfile.mkdtemp(prefix="run-requests-")
    base = tempfile.mkdtemp(prefix="run-answers-")
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, REQ_SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival-{i}")
        serve_requests(parquet_stream(spark, f"{folder}/arrival-*"), rows, catalog, f"{base}/answers", f"{base}/cp").awaitTermination()
    got = sorted(tuple(r) for r in read_answers(spark, f"{base}/answers").collect())
    want = sorted(tuple(r) for r in answer_requests(spark.createDataFrame([r1, r2, r3, r4], REQ_SCHEMA), rows, catalog).collect())
    assert got == want
    assert [g[0] for g in got] == [1, 2, 3, 4]


def test_waiting_files_share_batches_of_bounded_size(spark):
    folder = tempfile.mkdtemp(prefix="run-small-files-")
    spark.range(60).repartition(6).write.mode("overwrite").parquet(folder)

    def batches(**size):
        seen = []
        stream = parquet_stream(spark, folder, **size)
        query = stream.writeStream.foreachBatch(lambda df, _: seen.append(sorted(r.id for r in df.collect())))
        query.option("checkpointLocation", tempfile.mkdtemp(prefix="run-small-files-cp-")).trigger(availableNow=True).start().awaitTermination()
        return seen

    assert batches() == [list(range(60))]
    one_by_one = batches(batch_bytes=1)
    assert len(one_by_one) == 6
    assert sorted(i for batch in one_by_one for i in batch) == list(range(60))
