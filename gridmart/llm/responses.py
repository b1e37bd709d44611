"""Parse archived HTTP responses into headers, payload, page text and links."""

import base64
import hashlib
import html
import re
import zlib
from typing import NamedTuple

_FIELD = re.compile(r"^([^\s:]+)[ \t]*:[ \t]*([^\r\n]*)", re.M)
_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)

# No pattern scans past the next "<" or fails after a long search, so malformed HTML also parses in linear time.
_ATTRIBUTES = r"""(?:[^<>"]*(?:"[^"<]*"[^<>"]*)*|[^<>]*)>"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
# HTML elements that begin or end a line of text.
_BLOCKS = (
    "p|li|div|br|ul|ol|h[1-6]|article|aside|blockquote|body|dd|dl|dt|figcaption|figure|footer|form|head|header|hr"
    "|main|nav|option|pre|section|table|td|th|title|tr"
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCKS})(?=[\s/>]){_ATTRIBUTES}", re.I)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_ATTRIBUTES}")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<]*)"|'([^'<]*)'|([^\s<>]+))""", re.I
)
# Python rejects very long integer strings, and such character references are invalid anyway.
_LONG_REFERENCE = re.compile(r"&#\d{100,}")
_PAGE_TYPES = ("text/html", "application/xhtml+xml")


class Response(NamedTuple):
    """A parsed response. `text` is None unless the payload is decodable HTML or plain text."""

    status: int | None
    http_header: str | None
    payload: bytes
    title: str | None
    links: list[str]
    text: str | None


def header_fields(header: str) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, keeping the first of any duplicates."""
    if "\n " in header or "\n\t" in header:
        header = _FOLD.sub(" ", header)
    return {
        name.lower(): value.rstrip() for name, value in reversed(_FIELD.findall(header))
    }


def digest_matches(digest: str | None, *candidates: bytes) -> bool | None:
    """Check whether an `algorithm:value` digest (base32 or hex) matches any candidate.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    algorithm, _, expected = (digest or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digests = (hashlib.new(algorithm, data).digest() for data in candidates)
    return any(
        expected == actual.hex() or expected.rstrip("=") == _base32(actual)
        for actual in digests
    )


def parse_response(block: bytes, block_type: str) -> Response:
    """Parse a response block. A non-HTTP block is treated entirely as payload, with content type `block_type`."""
    status = _STATUS.match(block)
    http_header = None
    payload = block
    fields = {"content-type": block_type}
    if status:
        header_bytes, payload = [*_HEAD_END.split(block, maxsplit=1), b""][:2]
        http_header = header_bytes.decode("latin-1")
        fields = header_fields(http_header)
        if "chunked" in fields.get("transfer-encoding", "").lower():
            payload = _dechunk(payload)
    response = Response(status and int(status[1]), http_header, payload, None, [], None)

    content_type = fields.get("content-type", "").lower()
    is_html = (
        content_type.startswith(_PAGE_TYPES)
        or not content_type
        and payload[:1024].lstrip().startswith(b"<")
    )
    if not is_html and not content_type.startswith("text/plain"):
        return response
    content = _decompress(payload, fields.get("content-encoding", "").lower())
    if content is None:
        return response
    source = _decode_text(content, content_type, is_html)
    return (
        Response(*response[:3], *_parse_html(source))
        if is_html
        else response._replace(text=source)
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store the decoded body but keep the original header. Such bodies are returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if offset == size_match.end():
            break
    return b"".join(chunks) if chunks else body


def _decompress(payload: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return payload
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                return zlib.decompressobj(wbits).decompress(payload)
            except zlib.error:
                continue
    return None


def _decode_text(content: bytes, content_type: str, is_html: bool) -> str:
    charset_match = (
        _CHARSET.search(content_type)
        or is_html
        and _CHARSET.search(content[:1024].decode("latin-1"))
    )
    try:
        if charset_match and charset_match[1].lower() != "utf-8":
            return (
                content.decode(charset_match[1], "replace")
                .encode(errors="replace")
                .decode()
            )
    except (LookupError, UnicodeError):
        pass
    return content.decode(errors="replace").removeprefix("\N{BYTE ORDER MARK}")


def _unescape_html(text: str) -> str:
    return html.unescape(_LONG_REFERENCE.sub("&#0", text)) if "&" in text else text


def _parse_html(source: str) -> tuple[str | None, list[str], str]:
    """Extract the title, the unresolved link targets and the visible text, with one line per block element."""
    visible = _HIDDEN.sub("", source.replace("\0", ""))
    title = _TITLE.search(visible)
    links = [
        _unescape_html("".join(href_groups)) for href_groups in _LINK.findall(visible)
    ]
    blocks = _unescape_html(_TAG.sub("", _BLOCK_TAG.sub("\0", visible))).split("\0")
    lines = (" ".join(block.split()) for block in blocks if block)
    return (
        title and " ".join(_unescape_html(title[1]).split()),
        links,
        "\n".join(filter(None, lines)),
    )
