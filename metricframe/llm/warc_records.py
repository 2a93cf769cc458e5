"""Format and parse WARC 1.1 records: responses, which carry a payload, and revisits of an identical payload."""

import base64
import hashlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URI.
_URI_PUNCTUATION = "-._~:/?#[]@!$&'()*+,;=%"
_BLANK_LINE = b"\r\n\r\n"
# Headers required to parse any record.
_REQUIRED_HEADERS = (
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Target-URI",
    "WARC-Payload-Digest",
    "WARC-Block-Digest",
    "Content-Length",
)


class WarcRecord(NamedTuple):
    """A parsed WARC record for one page. Revisits carry the payload's size and digest, but not its bytes."""

    page_id: int
    target_uri: str
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None


def format_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    refers_to_url: str | None,
    date: str,
) -> bytes:
    """Serialize a page as a revisit if `refers_to` is set, otherwise a response, recomputing all headers and digests."""
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{refers_to}:{digest}>",
            "WARC-Refers-To-Target-URI": _target_uri(refers_to, refers_to_url),
            "WARC-Refers-To-Date": date,
        }
    headers |= {
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return _BLANK_LINE.join([warc_header.encode(), block, b""])


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream. Raises ValueError if a record is corrupt."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        headers = _read_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        http_header, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["WARC-Type"] == "response"
        is_block_valid = (
            stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            and _digest(block) == headers["WARC-Block-Digest"]
        )
        if not is_block_valid or (
            is_response and _digest(payload) != headers["WARC-Payload-Digest"]
        ):
            raise ValueError(f"the record {headers['WARC-Record-ID']} is damaged")
        yield WarcRecord(
            page_id=_parse_page_id(headers["WARC-Record-ID"]),
            target_uri=headers["WARC-Target-URI"],
            record_type=headers["WARC-Type"],
            payload=payload if is_response else None,
            payload_bytes=(
                len(payload)
                if is_response
                else int(http_header.rpartition(b"Content-Length: ")[2])
            ),
            payload_digest=headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            refers_to=(
                None if is_response else _parse_page_id(headers["WARC-Refers-To"])
            ),
        )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers = {}
    while line := stream.readline().rstrip():
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    required = (
        _REQUIRED_HEADERS
        if headers.get("WARC-Type") == "response"
        else (*_REQUIRED_HEADERS, "WARC-Refers-To")
    )
    if missing := [name for name in required if name not in headers]:
        raise ValueError(f"a record lacks {', '.join(missing)}")
    return headers


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _target_uri(page_id: int, url: str | None) -> str:
    """Return the percent-encoded URL, or a page URN if there is none. Encoding also prevents CRLF header injection."""
    return quote(url, safe=_URI_PUNCTUATION) if url else f"urn:page:{page_id}"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.split(":")[2])
