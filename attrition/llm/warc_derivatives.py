"""Derive WAT-style JSON metadata records and WET-style plain-text records from crawled responses.

Both reference the response in `WARC-Refers-To` and copy its target URI and date. The metadata record
references the text record in `WARC-Concurrent-To`. The JSON includes all of the response's WARC and HTTP
headers, its digests and whether they are valid. Record ids derive from the response's, so reruns are byte-identical.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from attrition.llm.batches import to_bytes_list, with_arrow_columns
from attrition.llm.warc import (
    Message,
    digest,
    verify_digest,
    format_record,
    parse_record,
)
from attrition.llm.web_pages import Page, extract_page


class Derivative(NamedTuple):
    """A derived `record`, along with its main headers and the digests of the source response."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    block_digest: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def build_derivatives(records: DataFrame) -> DataFrame:
    """Return one row per record derived from the `record` column: the other input columns, then the `Derivative` fields.

    Every response produces a `metadata` record. HTML and plain-text responses also produce a
    `conversion` record, even if it is empty. Other record types are skipped. A null or malformed record
    produces one row with only `problem` set. Digest mismatches and decompression failures are also
    reported in `problem`. Input rows are not deduplicated, and columns with conflicting names are replaced.
    """
    fields_ddl = ", ".join(
        f"{name}: {'BINARY' if name == 'record' else 'STRING'}"
        for name in Derivative._fields
    )
    sources = records.drop(*(name for name in Derivative._fields if name != "record"))
    derived = with_arrow_columns(
        sources,
        "record",
        f"record ARRAY<STRUCT<{fields_ddl}>>",
        lambda raw_records: [list(map(derive, to_bytes_list(raw_records)))],
    )
    return derived.select("*", inline("record")).drop(derived["record"])


def derive(raw_record: bytes) -> list[Derivative]:
    """Build the derivatives of a single WARC record."""
    try:
        source = parse_record(raw_record)
    except ValueError as error:
        return [Derivative(problem=str(error))]
    if source.by_name().get("warc-type", "").lower() != "response":
        return []
    parsed = _ParsedResponse(source)
    metadata = json.dumps(
        {"Envelope": parsed.envelope()}, ensure_ascii=False, separators=(",", ":")
    )
    if parsed.page is None:
        return [parsed.derivative("metadata", "application/json", metadata)]
    text_record = parsed.derivative(
        "conversion", "text/plain; charset=utf-8", parsed.page.text
    )
    return [
        parsed.derivative(
            "metadata", "application/json", metadata, concurrent=text_record.record_id
        ),
        text_record,
    ]


class _ParsedResponse:
    """A parsed WARC response record. Digests missing from its headers are computed."""

    def __init__(self, record: Message):
        self.record = record
        self.headers = record.by_name()
        self.response = (
            Message.parse(record.body) if record.body.startswith(b"HTTP/") else None
        )
        self.payload = (self.response or record).body
        self.digests, self.holds = {}, {}
        for part, data in (("block", record.body), ("payload", self.payload)):
            declared = self.headers.get(f"warc-{part}-digest")
            self.digests[part], self.holds[part] = declared or digest(
                data
            ), verify_digest(declared, data)
        self.problems = [
            f"the {part} digest does not hold"
            for part, is_valid in self.holds.items()
            if is_valid is False
        ]
        try:
            self.page = self.response and extract_page(self.response)
        except ValueError as error:
            self.page = None
            self.problems.append(str(error))

    def envelope(self) -> dict:
        return {
            "Format": self.record.first_line,
            "WARC-Header-Metadata": _headers_to_dict(self.record),
            "Payload-Metadata": {
                "Actual-Content-Length": len(self.record.body),
                "Block-Digest": self.digests["block"],
                "Block-Digest-Holds": self.holds["block"],
                "Entity-Length": len(self.payload),
                "Entity-Digest": self.digests["payload"],
                "Entity-Digest-Holds": self.holds["payload"],
                "HTTP-Response-Metadata": self.response
                and _response_metadata(self.response, self.page),
            },
        }

    def derivative(
        self,
        warc_type: str,
        content_type: str,
        content: str,
        concurrent: str | None = None,
    ) -> Derivative:
        source_id, target_uri, date = map(
            self.headers.get, ("warc-record-id", "warc-target-uri", "warc-date")
        )
        uuid_name = (
            f"{source_id} {target_uri} {date} {self.digests['block']} {warc_type}"
        )
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        block = content.encode(errors="replace")
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent,
            "WARC-Block-Digest": digest(block),
            "WARC-Refers-To-Block-Digest": self.digests["block"],
            "WARC-Refers-To-Payload-Digest": self.digests["payload"],
            "Content-Type": content_type,
        }
        digests = (fields["WARC-Block-Digest"], *self.digests.values())
        problem = "; ".join(self.problems) or None
        return Derivative(
            warc_type,
            record_id,
            source_id,
            target_uri,
            *digests,
            problem,
            format_record(fields, block),
        )


def _response_metadata(response: Message, page: Page | None) -> dict:
    return {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(maxsplit=2))
        ),
        "Headers": _headers_to_dict(response),
        "HTML-Metadata": page
        and {"Head": {"Title": page.title, "Metas": page.metas}, "Links": page.links},
    }


def _headers_to_dict(message: Message) -> dict[str, str | list[str]]:
    """Convert headers to a dict, preserving order and case. A repeated header maps to a list of its values."""
    values_by_name = {}
    for name, value in message.fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
