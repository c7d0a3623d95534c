"""Tests that convert hand-written ARC files to WARC and read them back. All captures are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest

from shoptrail.llm.web_archives import convert_arc_to_warc, read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://x.test/ 192.0.2.1 19990101000000 text/html 3\nWARC/1.1\r\n\r\n\xff\x00"
)
LARGE_PAYLOAD = bytes(range(256)) * 12_000


def make_arc_record(header, block):
    return b"%s %d\n%s\n" % (header, len(block), block)


ARC_V1_RECORDS = [
    make_arc_record(
        b"filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address\n",
    ),
    make_arc_record(
        b"http://a.test/late 192.0.2.1 19991231235959 text/html", HTTP_HEADERS + b"same"
    ),
    make_arc_record(
        b"http://a.test/a b\xe9 192.0.2.1 199701020304 text/html; charset=x",
        HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
    ),
    b"a damaged line\n",
    make_arc_record(b"dns:a.test 192.0.2.53 19970101000000 text/dns", b"same"),
    make_arc_record(b"http://a.test/empty - 19970101000000 no-type", HTTP_HEADERS),
    make_arc_record(b"http://a.test/empty - 19970101000000 no-type", HTTP_HEADERS),
    b"http://a.test/cut 192.0.2.1 19970101000000 text/html 99999999999\n"
    + HTTP_HEADERS
    + b"same",
]
ARC_V2_RECORDS = [
    make_arc_record(
        b"filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two",
        b"2 0 Test\nU\n",
    ),
    make_arc_record(
        b"http://b.test/early 192.0.2.2 19980101000000 text/css 302 f0 /to 9 t",
        HTTP_HEADERS + b"same",
    ),
    make_arc_record(
        b"https://b.test/long 192.0.2.2 19980101000000 image/gif 200 - - 99 two",
        HTTP_HEADERS + LARGE_PAYLOAD,
    ),
]


@pytest.fixture(scope="module")
def legacy(tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("legacy") / "old crawl"
    (arc_dir / "1998").mkdir(parents=True)
    (arc_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_dir / "1998" / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    (arc_dir / "empty.arc").touch()
    return str(arc_dir)


@pytest.fixture(scope="module")
def converted(spark, legacy, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("converted")
    report = convert_arc_to_warc(spark, legacy, str(warc_dir)).collect()
    return (
        warc_dir,
        sorted(map(tuple, report)),
        read_warc(spark, str(warc_dir)).collect(),
    )


def test_conversion_preserves_payloads_and_assigns_record_types(converted):
    _, report, records = converted
    assert report == [
        ("1998/two.arc.gz", "1998%2Ftwo.arc.gz.warc.gz", 2, 0, 0, 0, False),
        ("one.arc", "one.arc.warc.gz", 3, 2, 1, len(b"a damaged line\n"), True),
    ]
    assert all(row.is_intact for row in records)
    assert len({row.record_id for row in records}) == len(records)
    assert sorted(
        (row.target_uri or "", row.record_type, row.payload) for row in records
    ) == [
        ("", "warcinfo", b"1 0 Test\nURL IP-address\n"),
        ("", "warcinfo", b"2 0 Test\nU\n"),
        ("dns:a.test", "resource", b"same"),
        ("http://a.test/a%20b%E9", "response", HEADER_LIKE_PAYLOAD),
        ("http://a.test/cut", "response", b"same"),
        ("http://a.test/empty", "response", b""),
        ("http://a.test/empty", "revisit", b""),
        ("http://a.test/late", "revisit", b""),
        ("http://b.test/early", "response", b"same"),
        ("https://b.test/long", "response", LARGE_PAYLOAD),
    ]


def test_generates_warc_headers_and_revisit_refers_to_earliest_capture(converted):
    headers = {row.target_uri: row.headers for row in converted[2]}
    original = headers["http://b.test/early"]
    revisit = headers["http://a.test/late"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert original["warc-payload-digest"] == revisit["warc-payload-digest"] == digest
    assert revisit["warc-refers-to"] == original["warc-record-id"]
    assert (
        revisit["warc-refers-to-date"]
        == original["warc-date"]
        == "1998-01-01T00:00:00Z"
    )
    preserved_fields = (
        "warc-ip-address",
        "arc-result-code",
        "arc-checksum",
        "arc-location",
    )
    assert [original[name] for name in preserved_fields] == [
        "192.0.2.2",
        "302",
        "f0",
        "/to",
    ]
    assert headers["http://a.test/a%20b%E9"]["warc-date"] == "1997-01-02T03:04:00Z"
    assert headers["http://a.test/cut"]["warc-truncated"] == "unspecified"
    assert "warc-ip-address" not in headers["http://a.test/empty"]


def test_writes_one_gzip_member_per_record(converted):
    data = (converted[0] / "one.arc.warc.gz").read_bytes()
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert len(members) == 7
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_small_payloads_skip_deduplication_and_output_is_deterministic(
    spark, legacy, converted, tmp_path
):
    report = convert_arc_to_warc(
        spark, legacy, str(tmp_path), min_revisit_bytes=4
    ).collect()
    assert sum(row.revisits for row in report) == 1
    filename = "1998%2Ftwo.arc.gz.warc.gz"
    assert (tmp_path / filename).read_bytes() == (converted[0] / filename).read_bytes()


def test_empty_input_directory_produces_no_archives(spark, tmp_path, place):
    (tmp_path / "arc").mkdir()
    assert convert_arc_to_warc(spark, place("arc"), place("warc")).collect() == []
    assert read_warc(spark, place("warc")).collect() == []
