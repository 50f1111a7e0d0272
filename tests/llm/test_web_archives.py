"""Conversion of small archives that the tests write themselves."""

import gzip

from pyspark.sql import functions as F

from tidewater.llm import web_archives

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version, records):
    """An ARC file of (url, date, block); version 2 has more fields in each header line."""
    more = b" 200 - - 0 made-up.arc" if version == 2 else b""
    about = b"%d 0 made up\n" % version
    lines = [b"filedesc://made-up.arc 0.0.0.0 20010101000000 text/plain %d\n%s" % (len(about), about)]
    lines += [b"%s 192.0.2.1 %s text/html%s %d\n%s" % (url, date, more, len(block), block) for url, date, block in records]
    return b"\n".join(lines) + b"\n"


def test_archives_become_responses_and_revisits(spark, tmp_path):
    body = b"<p>\r\n\r\nWARC/1.0\r\n\xff\x00</p>"
    (tmp_path / "one.arc").write_bytes(arc(1, [
        (b"http://a.example/x y", b"20010102030405", HTTP + body),
        (b"http://b.example/", b"20010101", HTTP + body),
        (b"", b"20020101000000", HTTP),
    ]) + b"no header\nhttp://cut.example/ 192.0.2.1 20010101000000 text/html 900\nshort")
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc(2, [
        (b"http://c.example/", b"20030101000000", HTTP + body),
        (b"dns:c.example", b"20030101000000", b"192.0.2.1"),
        (b"http://d.example/", b"20030101000000", b""),
    ])))
    out = str(tmp_path / "warc")
    web_archives.convert_archives(spark, str(tmp_path / "*.arc*"), out)
    found = web_archives.read_warc(spark, out)
    rows = {r["url"]: r for r in web_archives.resolved_records(found).collect()}
    assert {u: (r["record_type"], r["payload_bytes"]) for u, r in rows.items()} == {
        "http://a.example/x y": ("revisit", len(body)), "http://b.example/": ("response", len(body)), "": ("response", 0),
        "http://c.example/": ("revisit", len(body)), "dns:c.example": ("resource", 9), "http://d.example/": ("revisit", 0),
    }
    first = rows["http://b.example/"]
    assert first["date"] == "2001-01-01T00:00:00Z" and first["payload_digest"] == web_archives.digest(body)
    assert {r["refers_to"] for r in rows.values() if r["payload_bytes"] == len(body)} == {None, first["record_id"]}
    assert all(r["http_header"] == (None if u in ("dns:c.example", "http://d.example/") else HTTP) for u, r in rows.items())


def test_frequent_keys_join_like_others(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "HOT_SHARE", 10)
    rows = spark.range(200).select("id", F.expr("case when id < 100 then 'hot' when id < 190 then concat('k', id) end").alias("key"))
    table = spark.createDataFrame([("hot", 1), ("k120", 2), ("none", 3)], "key string, value int")
    got = web_archives.join_few(rows, table, "key").collect()
    assert sorted(r["id"] for r in got) == list(range(200))
    assert all(r["value"] == (1 if r["id"] < 100 else 2 if r["id"] == 120 else None) for r in got)


def test_no_archives(spark, tmp_path):
    (tmp_path / "empty.arc").write_bytes(b"")
    out = str(tmp_path / "warc")
    web_archives.convert_archives(spark, str(tmp_path / "*.arc"), out)
    assert web_archives.resolved_records(spark.createDataFrame([], web_archives.WARC_SCHEMA)).count() == 0
