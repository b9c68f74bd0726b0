"""Web archives in Zstandard: WARC files with one frame for each record and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary. Frames are written by Spark's text writer, whose
line separator is set to an empty skippable frame, so that the files are valid on any file system Spark writes to.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillbill.llm.sampling import about
from rillbill.llm.storage import stored

DICTIONARY_MAGIC = b"\x5D\x2A\x4D\x18"
ZSTD_MAGIC = b"\x28\xB5\x2F\xFD"
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
LEVEL = 3
DICTIONARY_BYTES = 64 * 1024
#: Payloads below this are stored in full each time, as a reference would hardly be shorter.
LEAST_SHARED_BYTES = 100
#: Compressed bytes handed to the decompressor at a time.
STEP = 16 * 1024
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
          "payload_bytes long, payload_digest string, problem string")


def _skippable(content: bytes) -> bytes:
    return DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content


def train_dictionary(pages: DataFrame, most: int = 600) -> bytes:
    """A compression dictionary from about `most` pages of up to 64 KB, chosen by a hash of their id."""
    chosen = pages.where(about(most, pages.count(), "page_id") & (F.octet_length("html") <= 65536))
    samples = [row["html"].encode() for row in chosen.select("html").collect() if row["html"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too small samples
        return b"".join(samples)[-DICTIONARY_BYTES:]


def shared_payloads(pages: DataFrame) -> DataFrame:
    """`page_id`, `refers_to` of pages whose payload a page of smaller id has too."""
    payloads = (pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
                .select("page_id", F.sha2("html", 256).alias("digest")))
    shared = (payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
              .where("pages > 1").drop("pages"))
    return payloads.join(shared, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with the page as an HTTP response, or only its headers if it refers to another."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'unknown' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"]
    if url:
        uri = re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)
        lines.append(f"WARC-Target-URI: {uri}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write `pages` (`page_id`, `url`, `html`) as .warc.zst content, one file for each partition, to a new folder.

    The payload is the html in UTF-8, nothing for null. Of equal payloads of 100 bytes or more the page with
    the smallest id is a response, the others revisit it. Repeated rows give repeated records. A page without
    id is always a response, whose record is named <urn:page:unknown>. Other columns are ignored.
    """
    dictionary = train_dictionary(pages)
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=True)
        yield pa.RecordBatch.from_pydict({"frame": pa.array([_skippable(dictionary)] if dictionary else [], pa.binary())})
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html", "refers_to")))
            frames = [compressor.compress(record(page, url, (html or "").encode(), refers_to, date))
                      for page, url, html, refers_to in rows]
            yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    copies = stored(shared_payloads(pages), "shared-payloads")
    rows = pages.select("page_id", "url", "html").join(copies, "page_id", "left")
    frames = rows.mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(folder)


def frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed frames of an archive, whose dictionary is in its leading skippable frame if it has one."""
    known, at = None, 0
    if archive[:4] == DICTIONARY_MAGIC:
        content = archive[8:8 + int.from_bytes(archive[4:8], "little")]
        if content[:4] == ZSTD_MAGIC:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        known = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=known)
    while at < len(archive):
        magic = int.from_bytes(archive[at:at + 4], "little")
        if magic >> 4 == 0x184D2A5:
            at += 8 + int.from_bytes(archive[at + 4:at + 8], "little")
            continue
        one, pieces = decompressor.decompressobj(), []
        while not one.eof:
            if at >= len(archive):
                raise zstandard.ZstdError("the archive ends within a frame")
            step = archive[at:at + STEP]
            pieces.append(one.decompress(step))
            at += len(step) - len(one.unused_data)
        yield b"".join(pieces)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    """First line and header fields, whose names are in lower case."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(content: bytes) -> dict:
    """The columns of one record; `problem` says what is wrong with its headers, lengths or digest, if anything."""
    head, found, rest = content.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    row = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
           "payload": None, "payload_bytes": None, "payload_digest": None, "problem": None}
    length = fields.get("content-length", "")
    if not found or not version.startswith("WARC/1."):
        return row | {"problem": "no WARC header"}
    if not row["record_id"] or not row["record_type"] or not fields.get("warc-date"):
        return row | {"problem": "a mandatory header field is missing"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "the length is wrong"}
    block, http = rest[:-4], {}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(b"\r\n\r\n")
        http = _fields(http_head)[1]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    size = http.get("content-length", "")
    row |= {"payload_digest": digest, "payload_bytes": int(size) if size.isdecimal() else len(block)}
    if row["record_type"] == "revisit":
        return row
    if row["payload_bytes"] != len(block):
        return row | {"problem": "the payload's length is wrong"}
    if digest and re.fullmatch("[0-9a-f]{64}", digest) and hashlib.sha256(block).hexdigest() != digest:
        return row | {"problem": "the payload's digest is wrong"}
    return row | {"payload": block}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder, with the columns RECORD.

    A damaged record keeps its row and says so in `problem`; after a damaged frame the rest of that archive
    can't be read, which one row with only a `problem` reports. Archives are read whole, each by one task, and
    so must be below 2 GB.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("problem", pa.string())])

    def rows(archive: bytes) -> Iterator[dict]:
        try:
            yield from map(parse_record, frames(archive))
        except zstandard.ZstdError as error:
            yield {"problem": f"damaged frame: {error}"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                found: list[dict] = []
                for row in rows(archive.as_py()):
                    found.append(row)
                    if len(found) == 500:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD)
