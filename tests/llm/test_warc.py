"""Archives written and read back through their index."""

import gzip
import glob

from cardwatch.llm import warc
from cardwatch.session import scratch_path


def test_round_trip_and_revisits(spark, monkeypatch):
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 7)
    # Made-up pages: copies, a null address and text, blanks and line ends in an address.
    html = ["<p>é " + "x" * 200, "short", None, "<p>" + "y" * 500]
    pages = [(i, f"http://h{i % 5}.Example.org/a b\r\n/{i % 9}?q={i % 2}" if i % 11 else None, html[i % 4]) for i in range(120)]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    folder = scratch_path(spark, "test-archives")
    files = warc.write(df, folder)
    got = {r.page_id: r for r in warc.look_up(df, folder, files).collect()}
    assert len(got) == len(pages)
    for i, _, text in pages:
        first = i % 4 if len(text or "") >= warc.REVISIT_FROM and i >= 4 else None
        assert (bytes(got[i].payload).decode(), got[i].refers_to) == (text or "", first)
        assert got[i].record_type == ("response" if first is None else "revisit")
    unknown = spark.createDataFrame([(999, "http://a.example/"), (-5, None)], "page_id long, url string")
    assert {r.page_id: r.record_type for r in warc.look_up(unknown, folder, files).collect()} == {999: None, -5: None}
    path = folder.removeprefix("file:")
    records = b"".join(gzip.decompress(open(f, "rb").read()) for f in glob.glob(f"{path}/*.warc.gz"))
    assert records.count(b"WARC/1.1\r\n") == len(pages)


def test_no_pages(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    folder = scratch_path(spark, "test-archives")
    assert warc.look_up(df, folder, warc.write(df, folder)).count() == 0


def test_keys_reverse_the_host(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "https://www.Example.org/A?b#c")], "page_id long, url string")
    assert df.select(warc.capture_key(F.col("url"), F.col("page_id"))).first()[0] == "org,example,www)/A?b#c 8000000000000001"
