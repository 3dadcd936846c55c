"""Metadata and plain-text records derived from the responses of a web archive."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from opsight.llm.texts import by_bytes

_TAG = re.compile(r"</?([a-z][a-z0-9]*|[!?])", re.I)
_BLOCKS = set("p div br li ul ol dl dt dd h1 h2 h3 h4 h5 h6 tr table section article header footer nav main aside blockquote pre form hr".split())
_UNSEEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "head")}
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)

_CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?(?:\r?\n|\r?\Z)", re.I)
_TRAILERS = re.compile(rb"(?:[^\r\n:]+:[^\r\n]*\r?\n)*(?:\r?\n)?")
_WINDOWS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}  # as zlib names formats; some servers send deflate without its header

Headers = list[tuple[str, str]]


def parse_headers(block: bytes) -> tuple[str, Headers]:
    """The first line of a header block, and its fields in order; continued lines are joined."""
    first, *lines = block.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
    fields: Headers = []
    for line in lines:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return first, fields


def _get(fields: Headers, name: str) -> str | None:
    return next((v for n, v in fields if n.lower() == name), None)


def _split(block: bytes) -> tuple[bytes, bytes]:
    """What stands before and after the first empty line."""
    found = re.search(rb"\r?\n\r?\n", block)
    return (block[: found.start()], block[found.end() :]) if found else (block, b"")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block.

    The page is read once from left to right, so the time grows with its
    length whatever it holds. A comment, script or style that never ends
    takes the rest of the page with it, as in a browser.
    """
    parts, at, endless = [], 0, set()
    while (start := page.find("<", at)) >= 0:
        parts.append(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            parts.append(" ")
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = _TAG.match(page, start)
        end = page.find(">", start) if tag else start
        if end < 0:  # no tag ends from here on
            at = start
            break
        if not tag:
            parts.append("<")
            at = start + 1
            continue
        name, at = tag[1].lower(), end + 1
        if name in _UNSEEN and page[start + 1] != "/" and name not in endless:
            if close := _UNSEEN[name].search(page, at):
                parts.append(" ")
                at = close.end()
                continue
            endless.add(name)
            if name in ("script", "style"):
                at = len(page)
        if name in _BLOCKS:
            parts.append("\n")
    text = html.unescape("".join([*parts, page[at:]]))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def _record(fields: Headers, content: bytes) -> bytes:
    head = "".join(f"{n}: {v}\r\n" for n, v in [*fields, ("Content-Length", str(len(content)))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n"


def _join_chunks(body: bytes) -> bytes:
    """The data of a chunked body, as far as it goes. A body that was stored joined stays as it is."""
    parts, at = [], 0
    while found := _CHUNK.match(body, at):
        start, size = found.end(), int(found[1], 16)
        if not size:  # the end, but for trailers
            return b"".join(parts) if parts or _TRAILERS.fullmatch(body, start) else body
        end = min(start + size, len(body))
        parts.append(body[start:end])
        at = end + len(re.match(rb"\r?\n|", body[end : end + 2])[0])
        if at == end < len(body):  # no chunk ends here
            if len(parts) == 1:
                return body
            break
    return b"".join([*parts, body[at:]]) or body


def _unpack(body: bytes, windows: tuple[int, ...]) -> bytes:
    """The data of a compressed body, as far as it goes. A body that was stored unpacked stays as it is."""
    for window in windows:
        out, rest = [], body
        try:
            while rest:
                stream, at = zlib.decompressobj(window), 0
                while at < len(rest) and not stream.eof:
                    out.append(stream.decompress(rest[at : at + 512]))  # in pieces, as a damaged one gives nothing
                    at += 512
                rest = stream.unused_data + rest[at:]
        except zlib.error:
            if window < 0 or not any(out):
                continue
        return b"".join(out)
    return body


def _payload(body: bytes, fields: Headers) -> str:
    codings = [c.strip().lower() for name in ("content-encoding", "transfer-encoding") for n, v in fields if n.lower() == name for c in v.split(",")]
    for coding in reversed(codings):  # the last one applied is undone first
        if coding == "chunked":
            body = _join_chunks(body)
        elif coding in _WINDOWS:
            body = _unpack(body, _WINDOWS[coding])
    named = _CHARSET.search(_get(fields, "content-type") or "")
    try:
        text = body.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, UnicodeError):  # an unknown character set, or one that is not for pages
        text = body.decode("utf-8", "replace")
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")  # some sets give halves of characters


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of a response record; none for anything else.

    Both refer to the response by its id and repeat its address, date and
    payload digest. The metadata record holds the status line and headers
    that the server sent. Ids follow from the response's id, so deriving
    again gives the same records.
    """
    head, rest = _split(record or b"")
    version, fields = parse_headers(head)
    source_id = _get(fields, "warc-record-id")
    if not version.startswith("WARC/") or (_get(fields, "warc-type") or "").lower() != "response" or not source_id:
        return []
    length = _get(fields, "content-length") or ""
    block = rest[: int(length)] if length.isdecimal() and len(length) < 19 else rest
    http_head, body = _split(block)
    status, sent = parse_headers(http_head)
    payload = _get(fields, "warc-payload-digest") or digest(body)
    shared = [(n, v) for n, v in fields if n.lower() in ("warc-target-uri", "warc-date")]
    listed = [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in sent), ("payload-digest", payload)]
    contents = {
        "metadata": ("application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in listed).encode()),
        "conversion": ("text/plain; charset=utf-8", page_text(_payload(body, sent)).encode()),
    }
    out = []
    for kind, (media, content) in contents.items():
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
        block_digest = digest(content)
        named = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", source_id), *shared]
        whole = _record([*named, ("WARC-Block-Digest", block_digest), ("Content-Type", media)], content)
        out.append({"type": kind, "record_id": own_id, "refers_to": source_id, "target_uri": _get(fields, "warc-target-uri"), "payload_digest": payload, "block_digest": block_digest, "content": content.decode(), "record": whole})
    return out


_COLUMNS = {c: pa.binary() if c == "record" else pa.string() for c in ("type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest", "content", "record")}


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all response records in the binary column ``record``.

    Returns two rows a response: ``type``, ``record_id``, ``refers_to``,
    ``target_uri``, the digests of the response's payload and of the new
    record's content, the ``content`` as text and the whole ``record``.
    Nulls, records of other types and bytes that are no record give no rows;
    repeated responses give repeated rows.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, column="record"):
            rows = [row for record in batch.column("record").to_pylist() for row in derive(record)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(_COLUMNS))

    schema = ", ".join(f"{c} {'binary' if c == 'record' else 'string'}" for c in _COLUMNS)
    return responses.select("record").mapInArrow(convert, schema)
