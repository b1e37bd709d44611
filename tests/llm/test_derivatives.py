"""Tests for WARC files and WET/WAT derivatives. All pages and addresses are synthetic; some are deliberately malformed."""

import base64
import gzip
import hashlib
import json
import time

import pytest

from gridmart.llm.derivatives import FOLDER, build_derivatives, convert_archives
from gridmart.llm.responses import header_fields, parse_response
from gridmart.llm.warc import read_warc, write_warc
from tests.llm.corpora import make_documents
from tests.support import assert_rows_equal

RECORD_SCHEMA = "header string, block binary"
HTML_PAGE = (
    '<!DOCTYPE html><title>T &amp; U</title><script>var a = "</p><a href=no>";</script><!-- <p>no -->'
    '<p class="a>b">Caf&eacute;\n <b>one</b>two<br>1 < 2 <A id=x HREF="/x?a=1&amp;b=2">link</a><li><a href=y>y'
)


def _make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def _make_warc_record(name, block, *headers, kind="response"):
    lines = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{name}>",
        f"WARC-Target-URI: https://{name}.invalid/",
    ]
    lines += [
        "WARC-Date: 2024-05-06T07:08:09Z",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *lines]), block


def _serialize_records(*records):
    return b"".join(
        b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block) for header, block in records
    )


@pytest.mark.parametrize(
    ("block", "text"),
    [
        (
            _make_http_response(HTML_PAGE.encode(), "Content-Type: text/html"),
            "T & U\nCafé onetwo\n1 < 2 link\ny",
        ),
        (
            _make_http_response(
                b"<p>\xe9", "content-type: text/html;", " charset=latin-1"
            ),
            "é",
        ),
        (_make_http_response(b"<meta charset='cp1252'>\x80"), "€"),
        (
            _make_http_response(
                b"\xef\xbb\xbfa <b> \xff", "Content-Type: text/plain; charset=nonsense"
            ),
            "a <b> �",
        ),
        (
            _make_http_response(
                b"3\r\n<p>\r\n2;x\r\nhi\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "hi",
        ),
        (
            _make_http_response(
                gzip.compress(b"<p>hi"),
                "Content-Type: text/html",
                "Content-Encoding: gzip",
            ),
            "hi",
        ),
        (
            _make_http_response(
                b"\xff broken", "Content-Type: text/html", "Content-Encoding: gzip"
            ),
            None,
        ),
        (
            _make_http_response(
                b"<p>&#" + b"9" * 5000 + b";", "Content-Type: text/html"
            ),
            "�",
        ),
        (_make_http_response(b"\x89PNG", "Content-Type: image/png"), None),
        (b"HTTP/1.1 204 No Content", None),
        (b"", None),
    ],
)
def test_parse_response_extracts_text(block, text):
    assert parse_response(block, "application/http").text == text


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<p "', "<!--", "<script ", "<title ", '"', " "]
)
def test_malformed_html_parses_in_linear_time(unit):
    start_time = time.process_time()
    parse_response(
        _make_http_response(
            ("<a " + unit * 200_000).encode(), "Content-Type: text/html"
        ),
        "",
    )
    assert time.process_time() - start_time < 2


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(
    spark, tmp_path
):
    declared_digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(HTML_PAGE.encode()).digest()).decode()
    )
    block = _make_http_response(
        HTML_PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    page = _make_warc_record(
        "page",
        block,
        f"WARC-Payload-Digest: {declared_digest}",
        "WARC-IP-Address: 192.0.2.1",
    )
    image = _make_warc_record(
        "image",
        _make_http_response(b"\0", "Content-Type: image/png"),
        f"WARC-Block-Digest: {declared_digest}",
    )
    (tmp_path / "in.warc").write_bytes(
        _serialize_records(
            _make_warc_record("asked", b"GET /", kind="request"), page, image
        )
    )

    files_df = convert_archives(spark, str(tmp_path / "in.warc"), str(tmp_path))
    assert sorted(row.records for row in files_df.collect()) == [1, 2]
    derivatives = {}
    for row in read_warc(spark, str(tmp_path / FOLDER)).collect():
        fields = header_fields(row.header)
        assert (
            fields["warc-block-digest"]
            == f"sha256:{hashlib.sha256(row.block).hexdigest()}"
        )
        assert row.file.endswith(
            ".wet.gz" if fields["warc-type"] == "conversion" else ".wat.gz"
        )
        derivatives[fields["warc-type"], fields["warc-refers-to"]] = fields, bytes(
            row.block
        )

    wet_headers, text = derivatives["conversion", "<urn:test:page>"]
    wat_headers, metadata = derivatives["metadata", "<urn:test:page>"]
    assert (
        text.decode().startswith("T & U\nCafé")
        and wet_headers["warc-source-payload-digest"] == declared_digest
    )
    assert (wet_headers["warc-target-uri"], wet_headers["warc-date"]) == (
        "https://page.invalid/",
        "2024-05-06T07:08:09Z",
    )
    assert (
        wat_headers["warc-concurrent-to"]
        == wet_headers["warc-record-id"]
        != wat_headers["warc-record-id"]
    )
    metadata = json.loads(metadata)
    assert (metadata["warc_header"], metadata["payload_digest"]) == (
        page[0],
        declared_digest,
    ) and metadata["digests_match"]
    assert block.startswith(metadata["http_header"].encode() + b"\r\n\r\n")
    assert (metadata["status"], metadata["title"], metadata["links"]) == (
        200,
        "T & U",
        ["/x?a=1&b=2", "y"],
    )
    assert (
        json.loads(derivatives["metadata", "<urn:test:image>"][1])["digests_match"]
        is False
    )


@pytest.mark.parametrize("level", [0, 6])
def test_warc_round_trip_preserves_records(spark, tmp_path, level):
    blocks = {
        "nested": _serialize_records(_make_warc_record("inner", b"x")),
        "empty": b"",
        "long": bytes(3 << 20),
    }
    records = [_make_warc_record(name, block) for name, block in blocks.items()]
    write_warc(
        make_documents(spark, [*records, (None, None)], RECORD_SCHEMA),
        str(tmp_path),
        level=level,
    )
    assert_rows_equal(
        [
            (row.header, bytes(row.block))
            for row in read_warc(spark, str(tmp_path)).collect()
        ],
        records,
    )


def test_read_warc_reports_corruption_and_reads_valid_records(spark, tmp_path):
    valid_record = _serialize_records(_make_warc_record("a", b"body"))
    files = {
        "stray": (
            b"junk\nmore\n" + valid_record,
            ["stray bytes between records", None],
        ),
        "unsized": (
            b"WARC/1.0\r\nA: b\r\n\r\nbody\r\n\r\n" + valid_record,
            ["header without a length", None],
        ),
        "cut": (valid_record + valid_record[:-7], [None, "file is cut off"]),
        "broken": (
            gzip.compress(valid_record) + b"no member",
            [None, "broken compressed stream"],
        ),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    actual = [
        (row.file.rpartition("/")[2], row.ordinal, row.error)
        for row in read_warc(spark, str(tmp_path)).collect()
    ]
    assert_rows_equal(
        actual,
        [
            (name, *error)
            for name, (_, errors) in files.items()
            for error in enumerate(errors)
        ],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    page = _make_warc_record("page", _make_http_response(b"<p>hi"))
    rows = [
        page,
        page,
        (None, b"x"),
        ("WARC/1.1\r\nWARC-Type: response", None),
        ("", b""),
    ]
    derivatives = build_derivatives(
        make_documents(spark, rows, RECORD_SCHEMA)
    ).collect()
    assert len(derivatives) == 5 and len({row.header for row in derivatives}) == 3
    assert sum(row.refers_to.startswith("<urn:sha256:") for row in derivatives) == 1
    assert build_derivatives(make_documents(spark, [], RECORD_SCHEMA)).collect() == []
