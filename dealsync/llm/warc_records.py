"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import json
import string
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1, sha256
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"

# Standard WARC profile for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record: its header fields, excluding ``Content-Length``, and its content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def about_file(cls, record_id: str, file_name: str, date: str) -> "Record":
        """Build the ``warcinfo`` record that starts a file."""
        fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
        block = b"software: dealsync\r\nformat: WARC File Format 1.1\r\n"
        return cls(_identity_headers(WARCINFO, record_id, date) | fields, block)

    @classmethod
    def of_page(
        cls,
        date: str,
        record_id: str,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        refers_to: str | None,
        original_url: str | None,
        original_date: str | None,
    ) -> "Record":
        """Build a response record for a page, or a revisit record if ``refers_to`` is set.

        ``Page-ID`` and ``Page-URL`` are extension fields. The latter preserves a URL that is not a
        valid URI.
        """
        block = (
            _HTTP_HEADER_TEMPLATE % len(payload)
            + _BLANK_LINE
            + (b"" if refers_to else payload)
        )
        fields = _identity_headers(
            REVISIT if refers_to else RESPONSE, record_id, date
        ) | {
            "WARC-Target-URI": _as_uri(url),
            "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
            "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": json.dumps(page_id),
        }
        if fields["WARC-Target-URI"] != url:
            fields["Page-URL"] = json.dumps(url)
        if refers_to:
            fields |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": f"<{refers_to}>",
                "WARC-Refers-To-Target-URI": _as_uri(original_url),
                "WARC-Refers-To-Date": original_date,
            }
        return cls(fields, block)

    @property
    def record_type(self) -> str:
        return self.fields["WARC-Type"]

    @property
    def record_id(self) -> str:
        return self.fields["WARC-Record-ID"].strip("<>")

    @property
    def refers_to(self) -> str | None:
        return self.fields.get("WARC-Refers-To", "").strip("<>") or None

    @property
    def date(self) -> str:
        return self.fields["WARC-Date"]

    @property
    def page_id(self) -> int | None:
        return json.loads(self.fields["Page-ID"])

    @property
    def url(self) -> str | None:
        url_json = self.fields.get("Page-URL")
        return json.loads(url_json) if url_json else self.fields["WARC-Target-URI"]

    @property
    def payload(self) -> bytes | None:
        """The HTTP body of a response, or None for other record types."""
        return (
            self.block.partition(_BLANK_LINE)[2]
            if self.record_type == RESPONSE
            else None
        )

    @property
    def payload_bytes(self) -> int | None:
        return None if (payload := self.payload) is None else len(payload)

    @property
    def payload_sha256(self) -> bytes | None:
        """The deduplication key of a response's payload, since SHA-1 is not collision-resistant."""
        return None if (payload := self.payload) is None else sha256(payload).digest()

    @property
    def payload_digest(self) -> str:
        """The payload's SHA-1, recomputed for a response or read from the header for a revisit."""
        if (payload := self.payload) is None:
            return self.fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return base32_sha1(payload)

    def to_bytes(self) -> bytes:
        fields = self.fields | {"Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])


def iter_records(data: bytes, offset: int = 0) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, length, record)`` for each record in ``data``, starting at ``offset``."""
    while offset < len(data):
        if not data.startswith(b"WARC/1.", offset):
            raise ValueError(f"no record starts at offset {offset}")
        header_end = data.index(_BLANK_LINE, offset)
        _, *lines = data[offset:header_end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        start = header_end + len(_BLANK_LINE)
        end = start + int(fields.pop("Content-Length"))
        if not data.startswith(_BLANK_LINE, end):
            raise ValueError(
                f"the record at offset {offset} doesn't have its stated length"
            )
        yield offset, end + len(_BLANK_LINE) - offset, Record(fields, data[start:end])
        offset = end + len(_BLANK_LINE)


def base32_sha1(data: bytes) -> str:
    return b32encode(sha1(data, usedforsecurity=False).digest()).decode()


def _identity_headers(record_type: str, record_id: str, date: str) -> dict[str, str]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
    }


def _as_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"
