"""Web archives of pages, compressed record by record with a shared dictionary.

Files follow the WARC format in its Zstandard flavour (``.warc.zst``): a first,
skippable frame holds a dictionary built from a sample of the records, and each
record is a frame of its own, so any record can be read alone.  Pages that look
alike then compress nearly as well one by one as together.

Spark's text writer stores the frames, with an empty skippable frame as line
separator.  Archives thus land in any store that Spark can write, through its
commit protocol, and are split by records when read.  Pages with equal payloads
are archived once; the others become revisit records that refer to the first.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path

# Payloads below this many bytes are stored with every page.
MIN_REVISIT_BYTES = 100

# The dictionary's size, and the records it is built from: about how many, and the bytes used of each.
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 16 << 10

# An empty skippable frame, which readers pass over, and the mark of a dictionary frame.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_MARK = struct.pack("<I", 0x184D2A5D)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_bytes(page: dict, date: str) -> bytes:
    """One WARC record of a page: ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``."""
    revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]") if page["url"] else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "X-Payload-Length": len(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP + (b"" if revisit else page["payload"])
    fields["Content-Length"] = len(block)
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record from :func:`record_bytes`."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[len(HTTP) : int(fields["Content-Length"])]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary from sample records; the samples themselves where too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def archive_rows(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to`` for every page."""
    rows = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = (
        large.join(first.where("n > 1"), "digest")
        .where(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    return rows.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, path: str, date: str = "2017-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.zst`` files in the new folder ``path``.

    A NULL ``html`` is an empty payload and a NULL ``url`` is left out of the
    record.  Repeated rows are archived each on their own.
    """
    rows = archive_rows(pages)
    # One page in so many, by hash: no task then sends more than its share to the driver.
    every = 1 + pages.count() // SAMPLE_RECORDS
    sampled = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(every)) == 0).limit(2 * SAMPLE_RECORDS).select(
        "page_id", "url", F.encode(F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_BYTES), "utf-8").alias("payload")
    )
    samples = [record_bytes({**r.asDict(), "payload": bytes(r.payload), "digest": "", "refers_to": None}, date) for r in sampled.collect()]
    dictionary = build_dictionary(samples)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        started = False
        for frame in frames:
            out = [] if started else [DICTIONARY_MARK + struct.pack("<I", len(dictionary)) + dictionary]
            started = True
            for page in frame.astype(object).where(frame.notna(), None).to_dict("records"):
                level = 3
                while True:
                    packed = zstandard.ZstdCompressor(level, dict_data=shared).compress(record_bytes(page, date))
                    if SEPARATOR not in packed:
                        break
                    level += 1
                out.append(packed)
            yield pd.DataFrame({"frame": out})

    text = rows.select(
        F.col("page_id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string")
    ).mapInPandas(run, "frame binary")
    text.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records in ``path``: ids, url, payload, its full length and digest, and what a revisit refers to.

    Length and digest are those of the payload read; a revisit takes them from
    the response it refers to, and has none if no such response holds its digest.
    """
    lines = spark.read.option("lineSep", SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    marked = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MARK)
    # Archives written together embed one dictionary.
    dictionaries = [bytes(r[0])[8:] for r in lines.where(marked).distinct().collect()]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = [zstandard.ZstdCompressionDict(d) for d in dictionaries]
        readers = {d.dict_id(): zstandard.ZstdDecompressor(dict_data=d) for d in shared}
        for frame in frames:
            rows = []
            for data in frame["frame"]:
                reader = readers[zstandard.get_frame_parameters(data).dict_id]
                fields, payload = parse_record(reader.decompress(data))
                number = lambda name: fields.get(name, "<urn:page:>")[len("<urn:page:") : -1] or None
                rows.append(
                    (
                        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), payload,
                        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        fields["WARC-Type"], number("WARC-Refers-To"),
                    )
                )
            yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "payload", "noted_digest", "record_type", "refers_to"]
    kinds = ["string", "string", "binary", "string", "string", "string"]
    records = lines.where(~marked).mapInPandas(run, ", ".join(map(" ".join, zip(names, kinds))))
    records = records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
    size, digest = F.octet_length("payload").cast("long"), F.sha2("payload", 256)
    revisit = F.col("record_type") == "revisit"
    responses = records.where(~revisit & F.col("page_id").isNotNull()).select(
        F.col("page_id").alias("refers_to"), digest.alias("noted_digest"), size.alias("payload_bytes")
    )
    # Repeated pages are archived each on their own.
    found = records.where(revisit).join(responses.distinct(), ["refers_to", "noted_digest"], "left")
    columns = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    checked = F.when(F.col("payload_bytes").isNotNull(), F.col("noted_digest"))
    return (
        records.where(~revisit).withColumns({"payload_bytes": size, "payload_digest": digest}).select(columns)
        .union(found.withColumn("payload_digest", checked).select(columns))
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` below ``root`` in the shared folder, and list the records read back."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
