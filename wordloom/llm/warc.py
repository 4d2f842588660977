"""Metadata and plain-text records derived from WARC responses.

Each response record yields two records that refer to it by its identifier: a
``metadata`` record with the source's HTTP headers and digests, and a
``conversion`` record with the page's text.  Both are UTF-8 text, so Spark's
text writer lays them out as WARC files.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = ("id bigint, type string, record_id string, refers_to string, target_uri string, date string, "
          "source_digest string, digest_ok boolean, digest string, headers string, block string")

# Pages derived at a time, which bounds a task's memory.
_PAGES = 256

# A head shows nothing but stray text, which browsers move to the body, so its elements are hidden one by one;
# its end tag may be left out.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|"
                    r"nav|ol|p|pre|section|table|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*(?:>|\Z)")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
# Names that Python decodes by, but not as a charset of pages.
_NO_CHARSETS = {"punycode", "unicode_escape", "raw_unicode_escape"}
_HEX = re.compile(rb"[0-9A-Fa-f]+")
# Content that can be given as plain text, by type and by encoding.
_TEXT = re.compile(r"text/|html|xml|json|javascript", re.I)
_COMPRESSED, _PLAIN = ("gzip", "x-gzip", "deflate"), ("", "identity")
# Fields of the source that the derived records carry under their own names.
_CARRIED = {"warc-type", "warc-record-id", "warc-date", "warc-target-uri", "warc-payload-digest", "warc-block-digest",
            "content-type", "content-length"}
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def page_text(page: str) -> str:
    """The visible text of an HTML page: one line per block element, white space collapsed."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page.replace("\r", "\n"))))
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text).replace("\r", "\n"))).strip()


def _fields(block: bytes) -> list[tuple[str, str]]:
    """Names in lower case and values of all header lines, in order; names can be repeated."""
    pairs = (line.partition(b":") for line in re.sub(rb"\r?\n[ \t]+", b" ", block).splitlines()[1:])
    return [(name.decode("latin-1").strip().lower(), value.decode("utf-8", "replace").strip()) for name, _, value in pairs]


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        digits = body[at:end].split(b";")[0].strip()
        if not _HEX.fullmatch(digits):
            raise ValueError("no chunk size")
        size = int(digits, 16)
        if not size:
            break
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(out)


def _inflated(data: bytes) -> bytes:
    """All members of a gzip body, or a deflated one; what follows and is no member is padding."""
    out = []
    while True:
        member = zlib.decompressobj(47)
        out.append(member.decompress(data))
        data = member.unused_data
        if not data.startswith(b"\x1f\x8b"):
            return b"".join(out)


def _digest_matches(declared: str, data: bytes) -> bool | None:
    """Whether a ``algorithm:value`` digest fits, in hex or base 32; None if it can't be told."""
    import base64

    name, _, value = declared.partition(":")
    if not value or name.lower() not in ("sha1", "sha256", "md5"):
        return None
    found = hashlib.new(name.lower(), data).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _record(kind: str, source: dict[str, str], content_type: str, block: str) -> dict[str, str | None]:
    refers_to = source.get("warc-record-id", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
    data = block.encode("utf-8", "replace")
    digest = f"sha256:{hashlib.sha256(data).hexdigest()}"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to),
              ("WARC-Target-URI", source.get("warc-target-uri")), ("WARC-Date", source.get("warc-date")),
              ("WARC-Block-Digest", digest), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
    headers = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields if value)])
    return {"type": kind, "record_id": record_id, "refers_to": refers_to, "target_uri": source.get("warc-target-uri"),
            "date": source.get("warc-date"), "digest": digest, "headers": headers, "block": data.decode()}


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record.

    Pages that aren't text, or are packed in a way that can't be undone here,
    have a metadata record only.
    Anything else, null and malformed records included, gives one row of type
    ``skipped`` whose block says why.
    """
    head, gap, content = (record or b"").partition(b"\r\n\r\n")
    source_fields = _fields(head)
    source = dict(source_fields)
    if not head.startswith(b"WARC/") or not gap or source.get("warc-type") != "response":
        return [{"type": "skipped", "block": "not a WARC response record"}]
    length = source.get("content-length", "")
    content = content[:int(length)] if length.isascii() and length.isdigit() else content
    http, gap, body = content.partition(b"\r\n\r\n")
    if not http.startswith(b"HTTP/") or not gap:
        return [{"type": "skipped", "refers_to": source.get("warc-record-id"), "block": "no HTTP response"}]
    http_fields, payload = _fields(http), body
    answer = dict(http_fields)
    declared = source.get("warc-payload-digest", "")
    try:
        if "chunked" in answer.get("transfer-encoding", "").lower():
            payload = _unchunked(payload)
        matches = _digest_matches(declared, payload)
        packed = answer.get("content-encoding", "").strip().lower()
        if packed in _COMPRESSED:
            payload = _inflated(payload)
    except (ValueError, zlib.error):
        return [{"type": "skipped", "refers_to": source.get("warc-record-id"), "block": "undecodable payload"}]
    named = _CHARSET.search(http) or _CHARSET.search(payload[:1024])
    charset = named[1].decode().lower() if named else "utf-8"
    try:
        page = payload.decode("utf-8" if charset in _NO_CHARSETS else charset, "replace")
    except (LookupError, UnicodeError):  # unknown, or known for something else than whole texts
        page = payload.decode("utf-8", "replace")
    content_type = answer.get("content-type", "text/html")
    texts = []
    if _TEXT.search(content_type) and packed in (*_COMPRESSED, *_PLAIN):
        plain = page_text(page) if "html" in content_type.lower() else page.replace("\r\n", "\n")
        texts.append(_record("conversion", source, "text/plain; charset=utf-8", plain))
    status = http.splitlines()[0].decode("latin-1")
    fields = [*(("conversion-record-id", text["record_id"]) for text in texts), ("source-payload-digest", declared),
              ("source-block-digest", source.get("warc-block-digest", "")), ("http-status-line", status),
              *((f"source-header-{name}", value) for name, value in source_fields if name not in _CARRIED),
              *((f"http-header-{name}", value) for name, value in http_fields)]
    about = _record("metadata", source, "application/warc-fields", "\r\n".join(f"{k}: {v}" for k, v in fields if v))
    return [row | {"source_digest": declared or None, "digest_ok": matches} for row in (about, *texts)]


def derivatives(responses: DataFrame, id_column: str) -> DataFrame:
    """Derived records of ``responses`` (``id_column`` and ``record``, a WARC record's bytes).

    ``headers`` and ``block`` are the record as it will be stored; the other
    columns repeat its main fields.  ``digest_ok`` tells whether the source's
    payload digest fits, null if there is none that can be checked.
    """
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.int64() if n == "id" else pa.bool_() if n == "digest_ok" else pa.string()) for n in names])

    def derived(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _PAGES):
                rows = [{"id": i.as_py()} | row for i, record in zip(*batch.slice(at, _PAGES).columns)
                        for row in derive(record.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return responses.select(F.col(id_column).cast("bigint").alias("id"), "record").mapInArrow(derived, SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Store derived records as gzipped WARC files in a new folder.

    A record ends with two line ends, which Spark's text writer puts between
    rows.  Skipped rows are left out.
    """
    (records.where("type <> 'skipped'").select(F.concat_ws("\r\n\r\n", "headers", "block").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``headers`` (a map, names in lower case) and ``block`` of the records that ``write_warc`` stored."""
    start = "WARC/1.1\r\n"
    rows = spark.read.option("lineSep", start).text(path).where("value <> ''")
    head = F.substring_index("value", "\r\n\r\n", 1)
    pairs = F.transform(F.split(head, "\r\n"), lambda line: F.struct(
        F.lower(F.substring_index(line, ": ", 1)), F.regexp_replace(line, "^[^:]*: ", "")))
    block = F.substring(F.col("value"), F.length(head) + 5, F.length("value") - F.length(head) - 8)
    return rows.select(F.map_from_entries(pairs).alias("headers"), block.alias("block"))
