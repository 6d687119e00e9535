"""Streams over landed delivery files: restart half way, skip re-deliveries, match the batch results."""

import calendar
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from compare import rows_of_spark
from cardwatch.plans import jobs, terminals
from cardwatch.sources.feeds import Feeds
from cardwatch.sources.tables import Inputs
from cardwatch.streaming.report import ReportStream


def land(feed, out, deliveries):
    """Write each delivery of ``feed`` as one file whose time is its arrival."""
    pdf = feed.toPandas()
    for arrived, name in deliveries:
        part = pdf[(pdf["source_file"] == name) & (pdf["arrived_at"] == arrived)]
        path = os.path.join(out, f"{arrived:%Y%m%d%H%M%S}_{name}.parquet")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path, coerce_timestamps="us")
        when = calendar.timegm(arrived.timetuple())
        os.utime(path, (when, when))


def in_halves(spark, feed, make, read):
    root = tempfile.mkdtemp(prefix="cardwatch-stream-", dir="/tmp")
    landing = tempfile.mkdtemp(prefix="cardwatch-landing-", dir="/tmp")
    deliveries = sorted((r["arrived_at"], r["source_file"]) for r in feed.select("arrived_at", "source_file").distinct().collect())
    half = len(deliveries) // 2
    land(feed, landing, deliveries[:half])
    make(root).run(landing, feed.schema)
    land(feed, landing, deliveries[half:])
    make(root).run(landing, feed.schema)
    return read(make(root))


def test_report_stream_waits_for_a_date_that_arrives_after_the_next(spark, sf001):
    inputs = Inputs(spark, sf001)
    whole = Feeds.of(inputs)
    days = whole.feed_dates()[:3]
    feeds = {"txn": inputs.txn_feed(), "terminals": inputs.terminal_feed(), "blacklist": inputs.blacklist_feed(), "files": inputs.feed_files()}
    root = tempfile.mkdtemp(prefix="cardwatch-stream-", dir="/tmp")
    landings = {e: tempfile.mkdtemp(prefix="cardwatch-landing-", dir="/tmp") for e in feeds}
    for arrived, loaded in (([days[0], days[2]], days[:1]), ([days[1]], days)):
        names = [f[1] for d in arrived for f in whole.files_of(d).values()]
        for e, feed in feeds.items():
            feed.where(feed.source_file.isin(names)).coalesce(1).write.mode("append").parquet(landings[e])
        stream = ReportStream(spark, root, inputs)
        stream.run(landings, {e: f.schema for e, f in feeds.items()})
        assert stream.warehouse.loaded_days() == loaded
    want = jobs.report_as_run_daily(spark, sf001).where(f"report_dt <= '{days[2]}'")
    assert rows_of_spark(stream.warehouse.report()) == rows_of_spark(want)


def test_report_stream_goes_on_when_files_of_an_older_date_arrive(spark, sf001):
    inputs = Inputs(spark, sf001)
    whole = Feeds.of(inputs)
    old, first, second = whole.feed_dates()[:3]
    feeds = {"txn": inputs.txn_feed(), "terminals": inputs.terminal_feed(), "blacklist": inputs.blacklist_feed(), "files": inputs.feed_files()}
    root = tempfile.mkdtemp(prefix="cardwatch-stream-", dir="/tmp")
    landings = {e: tempfile.mkdtemp(prefix="cardwatch-landing-", dir="/tmp") for e in feeds}
    for arrived, loaded in (([first], [first]), ([old, second], [first, second])):
        names = [f[1] for d in arrived for f in whole.files_of(d).values()]
        for e, feed in feeds.items():
            feed.where(feed.source_file.isin(names)).coalesce(1).write.mode("append").parquet(landings[e])
        stream = ReportStream(spark, root, inputs)
        stream.run(landings, {e: f.schema for e, f in feeds.items()})
        assert stream.warehouse.loaded_days() == loaded
        assert {r.report_dt for r in stream.warehouse._runs("report_runs").collect()} == set(loaded)
    assert {r.source_file for r in stream.warehouse.set_aside().collect()} == {f[1] for f in whole.files_of(old).values()}
