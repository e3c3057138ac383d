"""Archives written and read back; all pages are made up."""

import datetime as dt
import glob
import io
import random

import pytest
import zstandard

from touchline.llm.web_archive import (DICTIONARY_MAGIC, SEPARATOR, page_record, parse_record, read_archives, stored_frame,
                                       write_archives)

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def page(i):
    words = " ".join(random.Random(i).choices(["match", "league", "goal", "référence", "table"], k=60))
    return f"<!DOCTYPE html><html lang='en'><head><title>Page {i}</title></head><body><p>{words}</p></body></html>"


def test_round_trip(spark, scratch):
    rows = [(i, f"http://example.com/{i}?q=a b", page(i % 700)) for i in range(800)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{scratch}/a",
                   archived_at=DAY)
    got = {int(r.key): r for r in read_archives(spark, f"{scratch}/a").collect()}
    assert len(got) == 800
    for i, _, html in rows:
        first = i % 700
        assert got[i].record_type == ("response" if i == first else "revisit") and got[i].payload_bytes == len(html.encode())
        assert got[i].refers_to == (None if i == first else str(first)) and got[i].url == f"http://example.com/{i}?q=a%20b"
        assert got[i].payload == (html.encode() if i == first else None)
        assert got[i].payload_digest == got[first].payload_digest
    archives = glob.glob(f"{scratch}/a/part-*")
    assert len(archives) == 3
    for name in archives:  # any Zstandard reader that is given the leading dictionary reads the archive
        with open(name, "rb") as file:
            data = file.read()
        assert data[:4] == DICTIONARY_MAGIC
        size = int.from_bytes(data[4:8], "little")
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
        records = unpack.stream_reader(io.BytesIO(data[8 + size:]), read_across_frames=True).read()
        assert records.startswith(b"WARC/1.1\r\n") and records.count(b"WARC-Record-ID") > 200


def test_odd_rows(spark, scratch):
    rows = [(5, None, None, "x"), (3, "", "", "x"), (None, "u", "", "x"), (9, "u\r\nv", "hi", "x"), (9, "u\r\nv", "hi", "x"),
            (10, "u", "tiny", "x"), (11, "u", "tiny", "x")]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, digest string")
    write_archives(table, f"{scratch}/b", least_revisit_bytes=0)
    got = sorted((r.key or "", r.record_type, r.refers_to, r.url) for r in read_archives(spark, f"{scratch}/b", False).collect())
    assert got == [("", "revisit", "3", "u"), ("10", "response", None, "u"), ("11", "revisit", "10", "u"),
                   ("3", "response", None, None), ("5", "revisit", "3", None), ("9", "response", None, "u%0D%0Av"),
                   ("9", "response", None, "u%0D%0Av")]
    write_archives(table, f"{scratch}/c", least_revisit_bytes=5)
    assert {r.record_type for r in read_archives(spark, f"{scratch}/c").collect()} == {"response"}
    write_archives(table.limit(0), f"{scratch}/d")
    assert read_archives(spark, f"{scratch}/d").count() == 0


def test_separator_within_a_record():
    noise = bytes(random.Random(2).choices(range(128), k=300_000))
    payload = SEPARATOR + noise + SEPARATOR * 3 + noise[:5] + SEPARATOR
    record = page_record("1", "u", payload, None, "2024-05-01T00:00:00Z")
    frame = stored_frame(record)
    assert SEPARATOR not in frame and zstandard.ZstdDecompressor().decompress(frame) == record
    assert parse_record(record)["payload"] == payload


def test_damaged_payload():
    with pytest.raises(ValueError):
        parse_record(page_record("1", "u", b"goal", None, "2024-05-01T00:00:00Z").replace(b"goal", b"foal"))
