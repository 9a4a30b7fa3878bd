import base64
import glob
import gzip
import hashlib
import os

import pytest

from keelson.llm import warc

HTML = "<p>été\r\n\r\nWARC/1.1</p>\0"


@pytest.fixture
def pages(spark, tmp_path):
    rows = [(5, "http://www.a.example.com/x?q=1", HTML), (3, "http://b.example.com/", HTML), (9, "http://www.a.example.com/x?q=1", HTML),
            (4, None, None), (8, "not a url\n", ""), (1, "http://[broken", "y" * 300_000), (None, "http://a.b/", HTML), (7, "http://c.example.com/a b", "spaced"), (3, "http://b.example.com/", HTML)]
    rows += [(i, f"http://h{i % 7}.example.com/{i}", f"page {i // 2}") for i in range(100, 400)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    return str(tmp_path), rows


def test_archives_come_back_whole(pages, spark):
    folder, rows = pages
    want = []
    for i, _, html in rows:
        first = min(j for j, _, other in rows if j is not None and (other or "") == (html or ""))
        data = (html or "").encode()
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *(("response", None) if i == first else ("revisit", first))))
    assert sorted(map(str, map(tuple, warc.archived_pages(spark, folder).collect()))) == sorted(map(str, want))


def test_lookup_reads_single_records(pages, spark, monkeypatch):
    monkeypatch.setattr(warc, "_BLOCK_CAPTURES", 20)
    folder = warc.write_archives(spark.read.parquet(f"{pages[0]}/pages.parquet"), "2026-01-01T00:00:00Z", least_bytes=10)
    index = warc.build_index(warc.read_captures(spark, folder))
    found = warc.look_up(index, "http://www.a.example.com/x?q=1")
    assert [(c["page_id"], c["record_type"], p.decode()) for c, p in found] == [(5, "revisit", ""), (9, "revisit", "")]
    assert [p.decode() for _, p in warc.look_up(index, "http://b.example.com/")] == [HTML, HTML]
    assert [p for _, p in warc.look_up(index, "http://h2.example.com/205")] == [b"page 102"]
    assert [p for _, p in warc.look_up(index, "http://c.example.com/a b")] == [b"spaced"]
    assert warc.look_up(index, "http://nowhere.example.com/") == []


def test_files_are_plain_multi_member_gzip(pages, spark):
    folder = warc.write_archives(spark.read.parquet(f"{pages[0]}/pages.parquet"), "2026-01-01T00:00:00Z")
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{folder.removeprefix('file:')}/part-*"))
    assert data.count(b"WARC/1.1\r\nWARC-Type") == len(pages[1])


def test_files_are_closed_by_size(pages, spark):
    table = spark.read.parquet(f"{pages[0]}/pages.parquet").coalesce(1)
    folder = warc.write_archives(table, "2026-01-01T00:00:00Z", file_bytes=10_000)
    sizes = [os.path.getsize(f) for f in glob.glob(f"{folder.removeprefix('file:')}/part-*")]
    assert len(sizes) > 5 and max(sizes) < 12_000
    assert warc.read_captures(spark, folder).count() == len(pages[1])


def test_empty_table(pages, spark, tmp_path):
    spark.read.parquet(f"{pages[0]}/pages.parquet").limit(0).write.parquet(str(tmp_path / "none/pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path / "none")).count() == 0
