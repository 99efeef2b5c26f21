"""Test derived WARC records against hand-written responses and the stdlib HTML parser. All captures are synthetic."""

import gzip
import hashlib
import io
import json
import random
import time
import zlib
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from attrition.llm.warc import (
    digest,
    format_record,
    parse_record,
    read_warc,
    iter_records,
    write_warc,
)
from attrition.llm.warc_derivatives import Derivative, build_derivatives, derive
from attrition.llm.web_pages import parse_html
from tests.llm.corpus import CONFLICTING_COLUMNS, to_multiset, with_conflicting_columns

SAMPLE_HTML = """<!DOCTYPE html><html><head><meta name=author content="A &amp; B"><TITLE>Caf&eacute;</TITLE>
<script>if (a < b) write("</p>")</script><style>p {}</style></head><body><!-- <p>hidden</p> -->
<p>One <b>bo</b>ld
word<br>1 < 2<p title="a > b"><a href='/next?a=1&amp;b=2'>Go <i>on</i></a><img src=x.png></body>"""


def response(body: bytes, *http_headers: str, **warc_fields: str | None) -> bytes:
    block = (
        "\r\n".join(
            ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"]), "", ""]
        ).encode()
        + body
    )
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2020-02-02T02:02:02Z",
        "WARC-Target-URI": "https://example.org/",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    }
    return format_record(
        default_fields
        | {name.replace("_", "-"): value for name, value in warc_fields.items()},
        block,
    )


def extract_record_text(record: bytes) -> str:
    return parse_record(derive(record)[1].record).body.decode()


class VisibleTextParser(HTMLParser):
    def __init__(self, markup: str):
        super().__init__()
        self.parts = []
        self.feed(markup)
        self.close()

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.parts.append(data)


def test_derived_records_are_linked_and_preserve_source_headers():
    http_headers = ["Content-Type: text/html", "Vary: a", "Vary: b,\r\n c"]
    source = response(SAMPLE_HTML.encode(), *http_headers, WARC_IP_Address="192.0.2.1")
    original = parse_record(source)
    metadata, conversion = (
        parse_record(derivative.record) for derivative in derive(source)
    )
    for warc_type, record in (("metadata", metadata), ("conversion", conversion)):
        fields = record.by_name()
        assert (fields["warc-type"], fields["warc-refers-to"]) == (
            warc_type,
            "<urn:test:1>",
        )
        assert fields["warc-block-digest"] == digest(record.body)
        assert all(
            fields[name] == original.by_name()[name]
            for name in ("warc-date", "warc-target-uri")
        )
        assert (
            fields["warc-refers-to-payload-digest"]
            == original.by_name()["warc-payload-digest"]
        )
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == conversion.by_name()["warc-record-id"]
    )
    assert conversion.body.decode() == "Café\nOne bold word\n1 < 2\nGo on"

    envelope = json.loads(metadata.body)["Envelope"]
    payload = envelope["Payload-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(original.fields)
    assert payload["Block-Digest-Holds"] and payload["Entity-Digest-Holds"]
    assert payload["HTTP-Response-Metadata"] == {
        "Response-Message": {"Version": "HTTP/1.1", "Status": "200", "Reason": "OK"},
        "Headers": {"Content-Type": "text/html", "Vary": ["a", "b, c"]},
        "HTML-Metadata": {
            "Head": {
                "Title": "Café",
                "Metas": [{"name": "author", "content": "A & B"}],
            },
            "Links": [
                {"path": "A@/href", "url": "/next?a=1&b=2", "text": "Go on"},
                {"path": "IMG@/src", "url": "x.png"},
            ],
        },
    }


@pytest.mark.parametrize(
    ("body", "header"),
    [
        (gzip.compress("<p>été".encode()), "Content-Encoding: gzip"),
        (zlib.compress("<p>été".encode(), wbits=-15), "Content-Encoding: deflate"),
        (
            b"4;x=1\r\n<p>\xc3\r\n4\r\n\xa9t\xc3\xa9\r\n0\r\n\r\n",
            "Transfer-Encoding: chunked",
        ),
        ("<p>été".encode(), "Transfer-Encoding: chunked"),
        (b"\xe9t\xe9", "content-type: TEXT/plain; charset=ISO-8859-1"),
        (b"<meta charset='windows-1252'>\xe9t\xe9", "Content-Type: text/html"),
        ("<p>été".encode("utf-16"), "Content-Type: text/html"),
        ("<p>été".encode(), "Content-Type: text/html; charset=hex"),
    ],
    ids=[
        "gzip",
        "deflate",
        "chunks",
        "joined chunks",
        "header charset",
        "meta charset",
        "mark",
        "no such charset",
    ],
)
def test_bodies_are_decompressed_and_decoded(body, header):
    assert extract_record_text(response(body, header)) == "été"


def test_handles_non_text_and_invalid_responses():
    def get_types_and_errors(record):
        return [
            (derivative.warc_type, derivative.problem) for derivative in derive(record)
        ]

    assert get_types_and_errors(response(b"\x89PNG", "Content-Type: image/png")) == [
        ("metadata", None)
    ]
    assert get_types_and_errors(response(b"?", "Content-Encoding: br")) == [
        ("metadata", "the body cannot be unpacked as br")
    ]
    bad_digest_record = response(b"a", WARC_Payload_Digest=digest(b"b"))
    assert get_types_and_errors(bad_digest_record)[1] == (
        "conversion",
        "the payload digest does not hold",
    )
    assert get_types_and_errors(response(b"a", WARC_Type="request")) == []
    assert get_types_and_errors(response(b"a long body")[:-8]) == [
        (None, "the record is shorter than its Content-Length")
    ]
    assert derive(response(b"a", WARC_Payload_Digest=None))[
        0
    ].source_payload_digest == digest(b"a")


@given(st.integers(0, 700), st.integers(0, 20), st.binary(max_size=8))
def test_derive_does_not_raise_on_corrupt_records(start, length, garbage):
    source = response(
        SAMPLE_HTML.encode(),
        "Transfer-Encoding: chunked",
        "Content-Type: text/html; charset=utf-8",
    )
    for derivative in derive(source[:start] + garbage + source[start + length :]):
        assert derivative.problem or parse_record(derivative.record)


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<script>", '<a x="', "<", "<a href=x>y", "<p =  ", "&"]
)
def test_unclosed_markup_parses_in_linear_time(piece):
    start = time.process_time()
    parse_html(piece * 200_000)
    assert time.process_time() - start < 10


def test_extracted_text_matches_stdlib_parser(tiny_dir):
    for markup in pq.read_table(f"{tiny_dir}/pages.parquet")["html"].to_pylist():
        assert "".join(parse_html(markup).text.split()) == "".join(
            "".join(VisibleTextParser(markup).parts).split()
        )


def test_build_derivatives_handles_edge_case_rows(frame):
    long_page = response(b"<p>word" * 200_000)
    records = [
        response(b""),
        response(b""),
        None,
        b"",
        long_page,
        response(b"x", WARC_Record_ID=None, WARC_Date=None),
    ]
    records_df = with_conflicting_columns(
        frame("record BINARY, refers_to INT", [(record, 1) for record in records])
    )
    derived_df = build_derivatives(records_df)
    assert derived_df.columns == [*CONFLICTING_COLUMNS, *Derivative._fields]
    assert to_multiset(derived_df.collect()) == to_multiset(
        (*CONFLICTING_COLUMNS, *row)
        for record in records
        for row in derive(record or b"")
    )
    assert (
        derived_df.count() == 10
        and extract_record_text(long_page).count("word") == 200_000
    )
    assert build_derivatives(frame("record BINARY", [])).collect() == []


def test_warc_files_round_trip(spark, frame, tmp_path):
    # The body of the second record is itself a WARC record.
    records = [
        response(SAMPLE_HTML.encode()),
        response(response(b"inner")),
        response(b""),
    ]
    files_df = write_warc(
        frame("record BINARY", [(record,) for record in [*records, None]]).repartition(
            2
        ),
        str(tmp_path),
    )
    assert sum(row.records for row in files_df.collect()) == 3
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    assert to_multiset(
        read_warc(spark, str(tmp_path)).select("record").collect()
    ) == to_multiset((record,) for record in records * 2)


def test_truncated_file_produces_error_row(spark, tmp_path):
    record = response(SAMPLE_HTML.encode())
    (tmp_path / "cut.warc.gz").write_bytes((gzip.compress(record) * 2)[:-40])
    (tmp_path / "cut.warc").write_bytes((record * 2)[:-40])
    derived_rows = (
        build_derivatives(read_warc(spark, str(tmp_path)))
        .select("position", "warc_type")
        .collect()
    )
    assert to_multiset(derived_rows) == to_multiset(
        [(0, "metadata"), (0, "conversion"), (1, None)] * 2
    )


@pytest.mark.parametrize("size", [0, 40_000, 3_000_000])
def test_reads_per_record_and_whole_file_gzip_of_any_size(size):
    records = [
        response(random.Random(size).randbytes(size)),
        response(b"a" * size),
        response(b"last"),
    ]
    for compressed in (
        b"".join(map(gzip.compress, records)),
        gzip.compress(b"".join(records)),
    ):
        assert list(iter_records(io.BytesIO(compressed))) == records


@given(st.integers(0, 400), st.integers(0, 400), st.binary(max_size=8))
def test_corrupt_gzip_member_does_not_affect_other_records(start, length, garbage):
    # Deliberately corrupt the second gzip member.
    records = [
        response(b"before"),
        response(SAMPLE_HTML.encode()),
        response(b"after"),
        response(b"last"),
    ]
    members = [gzip.compress(record, mtime=0) for record in records]
    members[1] = members[1][:start] + garbage + members[1][start + length :]
    first, *middle, third, fourth = iter_records(io.BytesIO(b"".join(members)))
    assert [first, third, fourth] == [records[0], *records[2:]]
    assert middle == [records[1]] or any(
        derive(record)[0].problem for record in reversed(middle)
    )


@pytest.mark.parametrize("length", [b"9" * 15, b"9" * 5000, b"-1", b""], ids=len)
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_recovers_after_invalid_content_length(length, pack):
    valid = response(b"good")
    malformed = (
        b"WARC/1.1\r\nContent-Length: %s\r\n\r\nlost\r\n\r\nlines\r\n\r\n" % length
    )
    first, corrupt, last = iter_records(
        io.BytesIO(b"".join(map(pack, (valid, malformed, valid))))
    )
    assert first == last == valid and derive(corrupt)[0].problem
