"""Pages written to a web archive and read back."""

import hashlib

from tallyloom.llm import archive


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "CHUNK_CHARS", 50)
    same = "<p>" + "é" * 60 + "</p>"
    pages = {
        3: None, 4: "", 5: "short", 6: "short", 7: same, 2: same, 9: same, 10: "\r\n\r\n" * 40, 11: "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\ny",
        12: "a" * 50, 13: "a" * 51, 14: "日本" * 500, 15: "W", 16: "﻿ lead and trail \r\n", 17: "a" * 99, 18: "a" * 99, -5: "tail\n",
    }
    rows = [(i, "http://a b.example/\r\nX: 1" if i % 2 else None, h, "x") for i, h in pages.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    archive_id = archive.write_archive(df, str(tmp_path / "warc"))
    chunks = archive.read_chunks(spark, str(tmp_path / "warc"), archive_id).collect()
    assert max(len(c.payload) for c in chunks) <= 50
    texts = {i: "".join(c.payload for c in sorted(chunks, key=lambda c: c.chunk) if c.page_id == i) for i in pages}
    assert texts == {i: "" if i in (7, 9) else h or "" for i, h in pages.items()}
    out = {r.page_id: r for r in archive.read_records(spark, str(tmp_path / "warc"), archive_id).collect()}
    assert set(out) == set(pages) and all(r.intact for r in out.values())
    for i, html in pages.items():
        data = (html or "").encode()
        assert (out[i].payload_bytes, out[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (out[i].record_type, out[i].refers_to) == (("revisit", 2) if i in (7, 9) else ("response", None))


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    archive_id = archive.write_archive(none, str(tmp_path / "warc"))
    assert archive.read_records(spark, str(tmp_path / "warc"), archive_id).count() == 0
