import base64
import gzip
import hashlib
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fxledger.llm import web_archive
from fxledger.llm.web_archive import merge_sorted, read_archives, url_key, write_archives

WHEN = datetime(2024, 5, 1, 12)
SCHEMA = "page_id long, url string, html string, digest string"


def _pages(spark):
    rows = [(i, f"https://www.site{i % 7}.example.com/Page/{i % 11}?q={i % 3}#x",
             f"<p>{i % 40} é</p>" * (i % 5), "other") for i in range(300)]
    rows += [(900, None, None, None), (901, "http://[bad", "", None), (902, "a\r\nb: c", "x\r\n\r\n", "")]
    return spark.createDataFrame(rows, SCHEMA), rows


@pytest.mark.parametrize("archive_bytes, range_captures", [
    (web_archive.ARCHIVE_BYTES, web_archive.RANGE_CAPTURES), (200, 40)])
def test_archives_hold_every_page_once(spark, scratch, monkeypatch, archive_bytes,
                                       range_captures):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", archive_bytes)
    monkeypatch.setattr(web_archive, "RANGE_CAPTURES", range_captures)
    pages, rows = _pages(spark)
    first, want = {}, set()
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        refers_to = first.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.add((page_id, len(payload), digest, "response", None) if refers_to == page_id
                 else (page_id, len(payload), digest, "revisit", refers_to))
    index = write_archives(pages, scratch, WHEN).cache()
    assert {tuple(r) for r in read_archives(index).collect()} == want

    captures = index.collect()
    places = [(r.url_key.encode(), r.captured, r.page_id) for r in captures]
    assert places == sorted(places) and len(places) == len(rows)
    capture = captures[-1]
    with open(capture.archive, "rb") as file:
        file.seek(capture.offset)
        record = gzip.decompress(file.read(capture.length))
    assert f"<urn:x-page:{capture.page_id}>".encode() in record

    history = index.where("url_key = 'com,example,site3)/page/3?q=0'")
    assert {r.page_id for r in read_archives(history).collect()} == {
        i for i in range(300) if (i % 7, i % 11, i % 3) == (3, 3, 0)}
    wrong = index.withColumn("page_id", F.col("page_id") + 1)
    with pytest.raises(Exception, match="another record"):
        read_archives(wrong).collect()


def test_small_payloads_missing_ids_and_no_rows(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same", ""), (2, "u", "same", ""), (None, "u", "a long one", ""),
                                   (5, "u", "a long one", ""), (5, "u", "a long one", "")], SCHEMA)
    got = read_archives(write_archives(pages, scratch, WHEN, min_bytes=5)).collect()
    assert sorted(((r.page_id or 0, r.refers_to) for r in got), key=str) == [
        (0, 5), (1, None), (2, None), (5, None), (5, None)]
    none = write_archives(spark.createDataFrame([], SCHEMA), scratch, WHEN)
    assert none.count() == 0 and read_archives(none).count() == 0


def test_merging_runs():
    rng = random.Random(7)
    for k in range(9):
        runs = [sorted((rng.randrange(20), i) for i in range(rng.randrange(6))) for _ in range(k)]
        assert list(merge_sorted(runs)) == sorted(x for run in runs for x in run)


def test_url_keys_keep_a_site_together():
    assert url_key("HTTPS://www.News.example.org/A?b#c") == "org,example,news)/a?b"
    assert url_key("http://example.org") == "org,example)/"
    assert url_key(None) == ""
