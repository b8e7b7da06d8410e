import gzip
import hashlib
import io

import pytest

from ratingflow.llm.archives import ARC_FIELDS, convert_archives, open_archive, read_arc, read_archives, read_warc, warc_date

PAGE = b"<p>" + b"the same page " * 20


def arc(version, *records, packed=True):
    """An ARC file of (url, date, block) records."""
    about = f"{version} 0 Example\n{ARC_FIELDS[version]}\n\n".encode()
    more = b"" if version == "1" else b"200 - - 0 - "
    lines = [b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain " + more + b"%d\n" % len(about) + about]
    lines += [b"%s 192.0.2.1 %s text/html %s%d\n%s" % (url.encode(), date.encode(), more, len(block), block)
              for url, date, block in records]
    return (b"".join(gzip.compress(x + b"\n") for x in lines)) if packed else b"\n".join(lines)


def http(payload):
    return b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload


@pytest.mark.parametrize("version", ["1", "2"])
def test_header_lines_of_both_versions(version):
    file = arc(version, ("http://a/b c", "20020304050607", http(b"x\ny")), ("dns:a", "2002", b"1.2.3.4"),
               packed=False)
    about, page, dns = read_arc(io.BufferedReader(io.BytesIO(file)))
    assert about.url == "filedesc://x.arc"
    assert (page.url, page.ip, page.date, page.content_type, page.block, page.cut) == ("http://a/b c",
                                                                                       "192.0.2.1",
                                                                                       "20020304050607",
                                                                                       "text/html",
                                                                                       http(b"x\ny"), False)
    assert (dns.url, dns.number, dns.block) == ("dns:a", 2, b"1.2.3.4")


def test_damaged_files():
    whole = arc("1", ("http://a/", "20020304050607", http(PAGE)), packed=False)
    assert list(read_arc(io.BufferedReader(io.BytesIO(whole[:-9]))))[-1].cut
    assert [r.url for r in read_arc(io.BufferedReader(io.BytesIO(b"no header\n\n" + whole)))] == ["filedesc://x.arc", "http://a/"]
    assert list(read_arc(io.BufferedReader(io.BytesIO(b"")))) == []


def test_dates():
    assert warc_date("20020304050607") == "2002-03-04T05:06:07Z" and warc_date("2002") == "2002-01-01T00:00:00Z"
    assert warc_date("") == warc_date("20021399000000") == warc_date("-") == "1970-01-01T00:00:00Z"


def test_files_come_back_as_warc(spark, tmp_path):
    small = b"tiny"
    files = {"a": arc("1", ("http://a/2", "20020102000000", http(PAGE)),
                      ("http://a/s", "20020101000000", http(small)),
                      ("http://a/t", "20020101000000", http(small))),
             "b": arc("2", ("http://b/1", "20020101000000", http(PAGE)), ("dns:b", "20020101000000", PAGE),
                      packed=False), "c": b""}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    paths = spark.createDataFrame([(str(tmp_path / n),) for n in [*files, "a"]] + [(None,)], "path string")
    new = spark.createDataFrame(convert_archives(paths, str(tmp_path / "out")).collect())
    records = read_archives(new.select("path").union(paths.where("path is null")).union(new.select("path"))).where(
        "record_type <> 'warcinfo'").collect()
    got = {r.url: r for r in records}
    assert len(records) == len({r.record_id for r in records})
    assert {u: r.record_type for u, r in got.items()} == {"http://a/2": "revisit", "http://a/s": "response",
                                                          "http://a/t": "response", "http://b/1": "response",
                                                          "dns:b": "resource"}
    assert got["http://a/2"].refers_to == got["http://b/1"].record_id and got["http://a/2"].payload_bytes == 0
    assert (got["http://b/1"].payload_bytes,
            got["http://b/1"].payload_digest) == (len(PAGE), hashlib.sha256(PAGE).hexdigest())
    for row in new.collect():
        with open_archive(row.path) as archive:
            for fields, block in read_warc(archive):
                assert fields["warc-block-digest"] == "sha256:" + hashlib.sha256(block).hexdigest()
