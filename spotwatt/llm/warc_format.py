"""Serialize WARC 1.1 records as gzip members and parse them from a stream."""

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

PAGE_ID_FIELD = "Page-ID"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_RESPONSE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class Capture:
    """Identifies a page's record. ``repeat`` is a sequence number among rows with the same id and payload."""

    page_id: int | None
    url: str | None
    payload_key: bytes
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(f"page/{self.page_id}/{self.payload_key.hex()}/{self.repeat}")

    @property
    def target(self) -> str:
        """The target URI, percent-encoded so that it can't break a header line."""
        return quote(self.url, _URI_PUNCTUATION) if self.url else "about:blank"


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"file/{name}/{date}"),
        "WARC-Date": date,
    }
    block = b"software: spotwatt\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        fields | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record or, given ``original``, a revisit record that refers to it and has only HTTP headers."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": sha1_label(payload),
        "Content-Type": _HTTP_RESPONSE,
        PAGE_ID_FIELD: capture.page_id,
    }
    if original is None:
        return _build_gzip_member(fields, http_headers.encode() + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _build_gzip_member(fields | revisit_fields, http_headers.encode())


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and HTTP payload. Raises ``ValueError`` on a length or digest mismatch."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"A record starts with {version[:20]!r}.")
        fields = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        payload = block.partition(_BLANK_LINE)[2]
        is_valid = (
            stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            and sha1_label(block) == fields["WARC-Block-Digest"]
        )
        if not is_valid or (
            fields["WARC-Type"] == "response"
            and sha1_label(payload) != fields["WARC-Payload-Digest"]
        ):
            raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged.")
        yield fields, payload


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return gzip.compress(
        _VERSION + header.encode() + b"\r\n" + block + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )
