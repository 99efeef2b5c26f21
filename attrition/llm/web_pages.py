"""Extract a page's text, title, meta tags and links from an HTTP response."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

from attrition.llm.warc import Message

HTML_TYPES = ("text/html", "application/xhtml+xml")

# The HTML elements that start a new line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)

# The attribute that holds the target URL of each link element.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
}

# A body that decompresses to more than this is rejected as a decompression bomb.
MAX_INFLATED_BYTES = 256 << 20

# Every alternative can match up to the end of the input, so unclosed markup is scanned only once.
_ATTRIBUTES_FRAGMENT = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)(?=[\s/>]){_ATTRIBUTES_FRAGMENT}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_FRAGMENT})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)(?:;[^\r\n]*)?\r\n")


@dataclass
class Page:
    """A page's visible text, with one line per block element, plus its title, meta tags and links."""

    text: str
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def extract_page(response: Message) -> Page | None:
    """Return the response's page, or None if it is not HTML or plain text. Raises `ValueError` if decompression fails."""
    headers = response.by_name()
    content_type = headers.get("content-type", HTML_TYPES[0])
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None
    body = (
        _dechunk_body(response.body)
        if "chunked" in headers.get("transfer-encoding", "").lower()
        else response.body
    )
    text = _decode_body(
        _decompress_body(body, headers.get("content-encoding", "").lower()),
        content_type,
    )
    return parse_html(text) if media_type in HTML_TYPES else Page(text)


def parse_html(markup: str) -> Page:
    """Parse HTML, tolerating unclosed and misnested tags. The text starts with the title and omits scripts, styles and comments."""
    page = Page("")
    parts = _MARKUP_PATTERN.split(markup)
    lines, open_link = [[parts[0]]], None
    for raw_text_tag, content, closing_slash, tag, attributes, text in zip(
        *(parts[offset::6] for offset in range(1, 7))
    ):
        tag = (tag or "").lower()
        if raw_text_tag and raw_text_tag.lower() == "title" and page.title is None:
            page.title = _normalize_text(content)
        elif tag in BLOCK_TAGS:
            lines.append([])
        elif tag == "meta" and not closing_slash:
            page.metas.append(_parse_attributes(attributes))
        elif tag == "a" and closing_slash and open_link:
            open_link[0]["text"], open_link = (
                _normalize_text("".join(open_link[1:])),
                None,
            )
        elif tag in LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag])
        ):
            page.links.append(
                {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url.strip()}
            )
            open_link = [page.links[-1]] if tag == "a" else open_link
        lines[-1].append(text)
        if open_link:
            open_link.append(text)
    blocks = map(_normalize_text, filter(None, map("".join, lines)))
    page.text = "\n".join(filter(None, [page.title, *blocks]))
    return page


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape("".join(values))
        for name, *values in _ATTRIBUTE_PATTERN.findall(text)
    }


def _dechunk_body(body: bytes) -> bytes:
    """The joined chunks. Crawlers often join them but keep the header, so a body without chunks is left alone."""
    chunks, position = [], 0
    while (match := _CHUNK_HEADER_PATTERN.match(body, position)) and (
        size := int(match[1], 16)
    ):
        position = min(match.end() + size, len(body))
        chunks.append(body[match.end() : position])
    return b"".join(chunks) if match or chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not body:
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Try with a gzip or zlib header first, then as raw deflate.
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                decompressed = zlib.decompressobj(wbits).decompress(
                    body, MAX_INFLATED_BYTES + 1
                )
            except zlib.error:
                continue
            if len(decompressed) <= MAX_INFLATED_BYTES:
                return decompressed
    raise ValueError(f"the body cannot be unpacked as {encoding}")


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the byte order mark, else the charset in the header or a leading meta tag, else UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(body, 0, 1024)
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return body.decode(charset_match[1].decode(), "replace")
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")
