"""Build and parse WARC 1.1 records: responses, and revisits that reference a response with the same payload."""

import base64
import hashlib
import re
import uuid
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
DOUBLE_CRLF = b"\r\n\r\n"


def build_warcinfo_record(date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    block = b"software: reelwise\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        fields | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> tuple[str, bytes]:
    """Return the id and bytes of a response record, or of a revisit record if `original` (page_id, url) is given."""
    digest = hashlib.sha1(payload).digest()
    record_id = _make_record_id(page_id, url, digest)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return record_id, _serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_make_record_id(original['page_id'], original['url'], digest)}>",
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return record_id, _serialize_record(fields, http_header)


def parse_page_record(record: bytes) -> dict:
    """Parse a record from `build_page_record`, raising ValueError if a response payload does not match its digest."""
    warc_header, _, body = record.partition(DOUBLE_CRLF)
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        DOUBLE_CRLF
    )
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(http_header.rpartition(b"Content-Length: ")[2])
        ),
        "payload_digest": digest.hex(),
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
    }


def _serialize_record(fields: dict, block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}".encode(),
            DOUBLE_CRLF,
            block,
            DOUBLE_CRLF,
        ]
    )


def _make_record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page_id} {_format_target_uri(url)} {digest.hex()}"
    ).urn


def _format_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else UNKNOWN_URL
    )
