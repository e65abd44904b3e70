"""Legacy archives made up for the tests: what their records become, and the way back."""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from stationlab.llm.archives import convert_arc, read_arc, read_warc

HTTP = b"HTTP/1.0 200 OK\r\nServer: \xe9\r\n\r\n"
BIG = bytes(range(256)) * 8
V1 = b"1 0 Crawl\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = (
    b"2 0 Crawl\nURL IP-address Archive-date Content-type Result-code Checksum Location "
    b"Offset Filename Archive-length\n"
)


def first(block):
    return b"filedesc://a.arc 0.0.0.0 19991231235959 text/plain %d\n" % len(block) + block


def arc1(url, date, mime, block, cut=0):
    return b"\n%s 10.0.0.1 %s %s %d\n%s" % (url, date, mime, len(block) + cut, block)


def arc2(url, date, mime, block):
    return b"\n%s 10.0.0.2 %s %s 200 QX - 0 a.arc %d\n%s" % (url, date, mime, len(block), block)


def archives(folder):
    os.makedirs(folder)
    old = first(V1) + b"".join([
        arc1(b"http://a/", b"19970203040506", b"text/html", HTTP + BIG),
        arc1(b"http://a/with blank", b"1997", b"text/html; charset=x", HTTP + b"small"),
        arc1(b"dns:a", b"19970203", b"text/dns", b"19970203\na. 1 IN A 10.0.0.1\n"),
        b"\nno record\nbegins here\n",
        arc1(b"http://b/", b"19979999999999", b"text/html", HTTP),
        arc1(b"http://c/", b"19970203040506", b"text/html", HTTP + b"ends early", cut=50),
    ])
    new = first(V2).replace(b"text/plain", b"text/plain 200 - - 0 a.arc") + b"".join([
        arc2(b"http://a/", b"20010203040506", b"text/html", HTTP + BIG),
        arc2(b"http://d/", b"20010203040507", b"text/html", HTTP.replace(b"200", b"201") + BIG),
        arc2(b"http://e/", b"20010203040506", b"text/html", HTTP + b"small"),
    ])
    with open(f"{folder}/old.arc", "wb") as f:
        f.write(old)
    with open(f"{folder}/new.arc.gz", "wb") as f:
        # Each record is compressed by itself, as crawlers do.
        half = len(first(V2)) + 30
        f.write(gzip.compress(new[:half]) + gzip.compress(new[half:]))
    open(f"{folder}/empty.arc", "wb").close()


def test_records_of_both_versions(spark, tmp_path):
    archives(f"{tmp_path}/arc")
    rows = read_arc(spark, f"{tmp_path}/arc").collect()
    assert len({r.record_id for r in rows}) == len(rows) == 11
    found = sorted((r.uri or "", r.date, r.type, r.content_type, bytes(r.block), r.truncated) for r in rows)
    web = "application/http; msgtype=response"
    assert [f for f in found if not f[0].startswith("urn:")] == sorted([
        ("", "1999-12-31T23:59:59Z", "warcinfo", "text/plain", V1, False),
        ("", "1999-12-31T23:59:59Z", "warcinfo", "text/plain", V2, False),
        ("dns:a", "1997-02-03T00:00:00Z", "resource", "text/dns", b"19970203\na. 1 IN A 10.0.0.1\n", False),
        ("http://a/", "1997-02-03T04:05:06Z", "response", web, HTTP + BIG, False),
        ("http://a/with blank", "1997-01-01T00:00:00Z", "response", web, HTTP + b"small", False),
        ("http://b/", "1999-12-31T23:59:59Z", "response", web, HTTP, False),
        ("http://c/", "1997-02-03T04:05:06Z", "response", web, HTTP + b"ends early", True),
        ("http://a/", "2001-02-03T04:05:06Z", "response", web, HTTP + BIG, False),
        ("http://d/", "2001-02-03T04:05:07Z", "response", web, HTTP.replace(b"200", b"201") + BIG, False),
        ("http://e/", "2001-02-03T04:05:06Z", "response", web, HTTP + b"small", False),
    ])
    assert [f[4].strip() for f in found if f[0].startswith("urn:")] == [b"no record\nbegins here"]


def test_converted_archives_read_back(spark, tmp_path):
    archives(f"{tmp_path}/arc")
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    before = {r.record_id: r for r in read_arc(spark, f"{tmp_path}/arc").collect()}
    after = {r.record_id: r for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert before.keys() == after.keys() and all(r.intact for r in after.values())
    for key, r in after.items():
        old = before[key]
        payload = bytes(old.block)[len(old.http_head) :]
        assert (r.date, r.uri, r.http_head) == (old.date, old.uri, old.http_head)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    revisits = {r.uri: after[r.refers_to].uri for r in after.values() if r.type == "revisit"}
    assert revisits == {"http://a/": "http://d/"}
    assert sum(r.type == "revisit" for r in after.values()) == 2


def test_another_record_can_keep_the_payload(spark, tmp_path):
    archives(f"{tmp_path}/arc")
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", 1, -F.unix_timestamp(F.to_timestamp("date")))
    found = read_warc(spark, f"{tmp_path}/warc").where("type = 'revisit'").collect()
    assert sorted((r.uri, r.payload_bytes) for r in found) == [("http://a/", 2048), ("http://d/", 2048), ("http://e/", 5)]
