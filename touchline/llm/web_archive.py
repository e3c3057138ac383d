"""Web pages written to WARC archives, compressed record by record with a shared Zstandard dictionary.

A page is short, so on its own it compresses badly. Before writing, a dictionary is built
from slices of records all over the table. It leads every archive in a skippable frame, and
each record follows as a frame of its own, so any record can be read alone. A payload that
occurs more than once is stored by the page with the least key; the others are `revisit`
records that refer to it.

Spark's text writer puts the frames into files, on any file system Spark reaches and safe
against repeated tasks. It needs a separator between rows: an empty skippable frame, which
Zstandard readers pass over. The same separator lets Spark read large archives in parallel
splits. Spark names the files part-*.txt; other WARC tools expect the ending .warc.zst.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table
from touchline.plans.warehouse import fresh_root
from touchline.session import materialize

DICTIONARY_BYTES = 112_640
#: The dictionary is built from about this many slices of this many characters, taken from all pages alike.
SAMPLE_SLICES, SLICE_CHARS = 2000, 4096

#: Magic number of the skippable frame that holds the dictionary, and of a compressed frame (little-endian).
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: An empty skippable frame.
SEPARATOR = b"P*M\x18\0\0\0\0"
BLOCK_LIMIT = 1 << 17

RECORD_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVED_SCHEMA = ("key string, url string, record_type string, payload_digest string, payload_bytes long, "
                   "refers_to string")


def page_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of another page with the HTTP header alone."""
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{quote(key or '', safe='')}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{quote(refers_to, safe='')}>"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The values of a record written by `page_record`, payload included; the digest of a stored payload is checked."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")

    def page(name: str) -> str | None:
        return unquote(fields[name][1:-1].removeprefix(RECORD_ID)) or None if name in fields else None

    return {"key": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_digest": digest, "payload_bytes": int(http.rsplit(b": ", 1)[1]),
            "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def stored_frame(record: bytes) -> bytes:
    """An uncompressed frame in which SEPARATOR does not occur: the record is cut into blocks in the midst of it."""
    cuts = [m.start() + 4 for m in re.finditer(re.escape(SEPARATOR), record)] + [len(record)]
    out, at = [FRAME_MAGIC, b"\xa0", len(record).to_bytes(4, "little")], 0
    for cut in cuts:
        while at < cut:
            to = min(cut, at + BLOCK_LIMIT)
            out += [((to - at) << 3 | (to == len(record))).to_bytes(3, "little"), record[at:to]]
            at = to
    return b"".join(out)


def train_dictionary(pages: DataFrame, total_chars: int, date: str) -> bytes:
    """A dictionary from slices of records, chosen by hash; empty if there is too little text to build one."""
    share = min(1.0, SAMPLE_SLICES * SLICE_CHARS / max(1, total_chars))
    places = F.filter(F.sequence(F.lit(0), F.floor(F.length("content") / SLICE_CHARS)),
                      lambda i: F.pmod(F.xxhash64("key", "url", i), F.lit(1 << 50)) < share * (1 << 50))
    rows = (pages.select("key", "url", "content", F.explode(places).alias("at"))
            .select("key", "url", F.substring("content", F.col("at") * SLICE_CHARS + 1, F.lit(SLICE_CHARS)).alias("part"))
            .collect())
    samples = [page_record(r.key, r.url, r.part.encode(), None, date) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", content: str = "html",
                   least_revisit_bytes: int = 0, archived_at: dt.datetime | None = None) -> None:
    """Archive every row of `pages` under `folder`, one archive per task.

    Of equal payloads of at least `least_revisit_bytes`, the row with the least key holds the
    payload. A null content is an empty payload. A null url has no target in its record, and
    white space in a url is percent-encoded. Rows without a key revisit a row with one if their
    payloads are equal. Rows that repeat the least key all hold the payload.
    """
    date = (archived_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select(F.col(key).alias("number"), F.col(key).cast("string").alias("key"), F.col(url).alias("url"),
                         F.coalesce(F.col(content), F.lit("")).alias("content"))
            .withColumn("digest", F.sha1("content")))
    payloads = materialize(rows.groupBy("digest").agg(
        F.min("number").alias("first"), F.count(F.lit(1)).alias("copies"), F.max(F.octet_length("content")).alias("bytes"),
        F.sum(F.length("content").cast("long")).alias("chars")), "payloads")
    copied = materialize(payloads.where((F.col("copies") > 1) & (F.col("bytes") >= least_revisit_bytes))
                         .select("digest", "first"), "copied-payloads")
    dictionary = train_dictionary(rows, payloads.agg(F.sum("chars")).first()[0] or 0, date)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        lead = [DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        for batch in batches:
            out = lead if len(batch) else []
            for row_key, row_url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                record = page_record(row_key, row_url, text.encode(), refers_to, date)
                frame = pack.compress(record)
                out.append(stored_frame(record) if SEPARATOR in frame else frame)
            if len(batch):
                lead = []
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    # Only payloads that occur repeatedly are joined, so this is a broadcast unless there are very many of them.
    refers_to = F.when(~F.col("number").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    (rows.join(copied, "digest", "left").select("key", "url", "content", refers_to.alias("refers_to"))
     .mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR.decode()).text(folder))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in `folder`, as ARCHIVED_SCHEMA and, if asked for, its payload (null for revisits)."""
    frames = (spark.read.option("lineSep", SEPARATOR.decode()).text(folder)
              .select(F.col("value").cast("binary").alias("frame")))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    # One for each write into the folder, however many archives it made.
    found = [zstandard.ZstdCompressionDict(bytes(r.frame[8:])) for r in frames.where(is_dictionary).distinct().collect()]
    dictionaries = {d.dict_id(): d.as_bytes() for d in found}
    schema = ARCHIVED_SCHEMA + (", payload binary" if with_payload else "")
    kinds = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                       for c in schema.split(", ")])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = {n: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for n, d in dictionaries.items()}
        unpack[0] = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = [parse_record(unpack[zstandard.get_frame_parameters(f).dict_id].decompress(f))
                    for f in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pylist([{n: r[n] for n in kinds.names} for r in rows], kinds)

    return frames.where(~is_dictionary).mapInArrow(records, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: which record does each page have?"""
    folder = fresh_root(spark, "web-archive")
    write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url")
