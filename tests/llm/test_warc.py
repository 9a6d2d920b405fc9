import glob
import hashlib

import zstandard
from pyspark.sql import functions as F

from starmart.llm import warc


def test_archives_read_back_exactly(spark, tmp_path):
    page = "<html><head><title>Shop</title></head><body>%s</body></html>"
    html = [page % f"<p>item {i} über \r\n\r\n {'text ' * (i % 50)}</p>" for i in range(200)]
    rows = [(i + 5, f"http://a.example/{i}?x=ü\r\nX: 1", h, "x") for i, h in enumerate(html)]
    rows += [(300 + i, None, html[3] * 2, "x") for i in range(40)] + [(2, "u", html[7] * 2, "x"), (1, "u", html[7] * 2, "x")]
    rows += [(400, "u", None, "x"), (401, "u", "", "x"), (402, "u", "short", "x"), (403, "u", "short", "x")]
    rows += [(None, "u", "no id", "x"), (5, rows[0][1], html[0], "x"), (404, "u", "long " * 300_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    first = {}
    for i, _, h, _ in rows:
        if i is not None and len((h or "").encode()) >= 100:
            first[h] = min(first.get(h, i), i)
    want = []
    for i, _, h, _ in rows:
        data = (h or "").encode()
        refers = first.get(h, i) if first.get(h, i) != i else None
        want.append((i, b"" if refers else data, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers))
    got = warc.read_archives(spark, path).drop("url").collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(want, key=str)
    # Any Zstandard reader can walk through a file, given the dictionary in its first frame.
    for name in glob.glob(path + "/part-*"):
        data = open(name, "rb").read()
        assert data.startswith(warc.DICTIONARY_MARK)
        size = int.from_bytes(data[4:8], "little")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
        with reader.stream_reader(data[8 + size :], read_across_frames=True) as stream:
            assert stream.read().startswith(b"WARC/1.1\r\n")


def test_digests_are_those_of_the_payload_read(spark, tmp_path, monkeypatch):
    """The payload is damaged on purpose after its digest was noted."""
    html = "some page " * 20
    pages = spark.createDataFrame([(1, "u", html), (2, "u", html)], "page_id long, url string, html string")
    rows = warc.archive_rows(pages).withColumn("payload", F.encode(F.lit("damaged"), "utf-8"))
    monkeypatch.setattr(warc, "archive_rows", lambda _: rows)
    warc.write_archives(pages, str(tmp_path / "damaged"))
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, str(tmp_path / "damaged")).collect()}
    assert got == {1: (7, hashlib.sha256(b"damaged").hexdigest()), 2: (None, None)}


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []
