"""Serialize pages as WARC 1.1 records and parse records from a stream."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

NO_URL = "about:invalid"

_VERSION = b"WARC/1.1\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """The fields that identify a record. ``repeat`` disambiguates duplicate rows."""

    page_id: int | None
    url: str | None
    sha1: bytes
    repeat: int = 0

    @property
    def record_id(self) -> str:
        """A content-derived id that is stable across runs."""
        return _make_urn(f"{self.page_id} {self.sha1.hex()} {self.repeat} {self.url!a}")

    @property
    def target(self) -> str:
        """The URL with header-unsafe characters percent-encoded."""
        return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), self.url or NO_URL)


def build_info_record(first_page: Capture, date: str) -> bytes:
    """Build a file's leading ``warcinfo`` record, deriving its id from ``first_page``."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_urn(f"before {first_page.record_id}"),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, _lines({"software": "reelwise", "format": "WARC File Format 1.1"})
    )


def build_page_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a ``response`` record, or a ``revisit`` without the payload if ``original`` is set."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": _labelled(page.sha1),
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            # The standard WARC profile for a revisit with an identical payload.
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _lines(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    return _serialize_record(
        headers,
        b"HTTP/1.1 200 OK\r\n%b\r\n%b" % (http_headers, b"" if original else payload),
    )


def parse_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed stream, raising on a corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        headers = _parse_header_fields(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(headers["content-length"]))
        digest_matches = headers["warc-block-digest"] == _labelled(
            hashlib.sha1(block).digest()
        )
        if (
            not digest_matches
            or stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
        ):
            raise ValueError(f"The record {headers['warc-record-id']} is damaged")
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_RECORD_TERMINATOR)
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None if headers["warc-target-uri"] == NO_URL else headers["warc-target-uri"]
        ),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("warc-refers-to"),
        "stated_bytes": int(
            _parse_header_fields(http_headers.split(b"\r\n")[1:])["content-length"]
        ),
        "stated_sha1": digest.hex(),
        "payload": payload if headers["warc-type"] == "response" else None,
    }


def _serialize_record(headers: dict, block: bytes) -> bytes:
    digest_header = {"WARC-Block-Digest": _labelled(hashlib.sha1(block).digest())}
    header_bytes = _lines(headers | digest_header | {"Content-Length": len(block)})
    return b"".join([_VERSION, header_bytes, b"\r\n", block, _RECORD_TERMINATOR])


def _lines(fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def _parse_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _labelled(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _make_urn(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
