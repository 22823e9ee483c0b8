"""Build and parse WARC records (ISO 28500:2017), each compressed separately to allow range reads."""

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

GZIP_WBITS = 16 + zlib.MAX_WBITS
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DOUBLE_CRLF = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has an empty payload but still carries the payload digest."""

    page_id: int | None
    record_type: str
    refers_to: int | None
    digest: bytes
    payload: bytes


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that the URL is safe in a header line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return zlib.compress(
        b"".join([header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]), wbits=GZIP_WBITS
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: strongroom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's payload, or a revisit if it ``refers_to`` another page."""
    digest, payload = page["digest"], page["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(f"{page['page_id']}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d%s" % (len(payload), _DOUBLE_CRLF)
    if page["refers_to"] is None:
        return _compress_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{page['refers_to']}/{digest}"),
        "WARC-Refers-To-Target-URI": _escape_target_uri(page["refers_to_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["refers_to"],
    }
    return _compress_record(fields, http_header)


def parse_record(gzip_member: bytes) -> Record:
    """Parse a record produced by ``build_page_record`` and validate its length and digest."""
    header, _, body = zlib.decompress(gzip_member, GZIP_WBITS).partition(_DOUBLE_CRLF)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    size = int(fields["Content-Length"])
    payload = body[:size].partition(_DOUBLE_CRLF)[2]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_revisit = fields["WARC-Type"] == "revisit"
    if body[size:] != _DOUBLE_CRLF or not (
        is_revisit or hashlib.sha1(payload).digest() == digest
    ):
        raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(page_id, fields["WARC-Type"], refers_to, digest, payload)
