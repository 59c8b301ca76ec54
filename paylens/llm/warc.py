"""Web archives (WARC): write pages as one gzip member per record, and read archives in splits.

Writing. Spark's text writer stores the compressed records as they are, so archives go to any store
that Spark can write and survive retried tasks. It must put a separator between rows; an empty gzip
member serves, which readers of multi-member gzip skip.

Reading. Each task scans its byte range for the gzip magic number, checks each candidate by
decompressing it and reading its WARC header, and owns the records that start in its range. The magic
number can also turn up inside compressed data. Such pieces are joined to their member; where a split
boundary separates them, the fragments are joined per file afterwards.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.common import new_folder, read_corpus
from paylens.llm.exact_dedup import copy_groups

MAGIC = b"\x1f\x8b\x08"
SEPARATOR = gzip.compress(b"", mtime=0)
#: Characters that may stand in a URI; others are percent-encoded.
URI_SAFE = "!#$%&'()*+,/:;=?@[]~"
FRAGMENTS = "path string, block long, place long, is_start boolean, data binary"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(page_id: str, url: str | None, html: str | None, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit without."""
    payload = (html or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.0",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=URI_SAFE)}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Writes one record per page below ``path``.

    Of pages with equal payloads the one with the smallest id is stored; the others become revisits
    of it. NULL html is an empty payload, a NULL url an empty URI.
    """
    stamp = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    digests = pages.select("page_id", F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary"))).alias("digest"))
    revisits = (
        copy_groups(digests, "page_id", "digest", keep="smallest")
        .where(F.col("page_id") != F.col("keep_id"))
        .select("page_id", F.col("keep_id").cast("string").alias("refers_to"))
        .distinct()
    )

    @F.pandas_udf("binary")
    def member(page_id: pd.Series, url: pd.Series, html: pd.Series, refers_to: pd.Series) -> pd.Series:
        return pd.Series(
            [
                record_member(i, u, h, r, stamp)
                for i, u, h, r in zip(page_id, url, html, refers_to)
            ]
        )

    records = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    records.select(member(F.col("page_id").cast("string"), "url", "html", "refers_to").cast("string").alias("value")).write.option(
        "encoding", "ISO-8859-1"
    ).option("lineSep", SEPARATOR.decode("latin-1")).text(path)


def header_fields(text: bytes) -> dict[str, str]:
    """The fields of a header block by lower-case name."""
    lines = (line.partition(b":") for line in text.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def record_row(content: bytes, with_payload: bool) -> tuple | None:
    """A decompressed record as a row of ``RECORDS``; ``None`` for an empty member."""
    if not content:
        return None
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = header_fields(head)
    block = rest[: int(fields.get("content-length", 0))]
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            size = int(header_fields(http).get("content-length", 0))
    if kind == "revisit":
        payload = None
    else:
        digest = payload_digest(payload)
    ids = [fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to")]
    return ids[0], kind, fields.get("warc-target-uri"), ids[1], digest, size, payload if with_payload else None


class Member:
    """A gzip member that is put together from pieces between magic numbers."""

    def __init__(self) -> None:
        self.decoder, self.content, self.raw = zlib.decompressobj(31), b"", b""

    def add(self, piece: bytes) -> bool:
        """Takes the next piece; false if the data cannot be a WARC record."""
        try:
            self.content += self.decoder.decompress(piece)
        except zlib.error:
            return False
        self.raw += piece
        return b"WARC/".startswith(self.content[:5])

    @property
    def whole(self) -> bool:
        return self.decoder.eof


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``, in splits of any size.

    Columns are those of ``RECORDS``. The digest and size are computed from the stored payload; a
    revisit carries those of the record it refers to. Bytes that belong to no record raise an error. So do files
    whose name ends in ``.gz``: Spark would unpack them before their bytes can be scanned; rename them first.
    """
    packed = [name for name in spark.read.text(path).inputFiles() if name.lower().endswith(".gz")]
    if packed:
        raise ValueError(f"{len(packed)} archives have names that end in .gz, such as {packed[0]}; rename them without it")
    pieces = (
        spark.read.option("encoding", "ISO-8859-1")
        .option("lineSep", MAGIC.decode("latin-1"))
        .text(path)
        .select(
            F.col("value").cast("binary").alias("data"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
        )
    )

    def scan(batches: Iterator[pd.DataFrame], fragments: bool) -> Iterator[pd.DataFrame]:
        split, place, member = None, 0, None
        for batch in batches:
            rows: list[tuple] = []
            for data, file, block in batch.itertuples(index=False):
                if split != (file, block):
                    if member and fragments:
                        rows.append((*split, place, True, member.raw))
                    split, place, member = (file, block), 0, None
                    if block == 0:  # what stands before the file's first magic number
                        continue
                place += 1
                piece = MAGIC + data
                if member and not member.add(piece):
                    if member.content:
                        raise ValueError(f"damaged record in {file}")
                    if fragments:  # it only looked like a start: the end of a record of the split before
                        rows.append((file, block, place - 1, False, member.raw))
                    member = None
                elif member:
                    piece = b""
                if member is None:
                    member = Member()
                    if not member.add(piece):
                        if fragments:
                            rows.append((file, block, place, False, piece))
                        member = None
                if member and member.whole:
                    if not fragments and (row := record_row(member.content, with_payload)):
                        rows.append(row)
                    member = None
            if rows:
                yield pd.DataFrame(rows)
        if member and fragments:
            yield pd.DataFrame([(*split, place, True, member.raw)])

    def join_fragments(parts: pd.DataFrame) -> pd.DataFrame:
        rows, member = [], None
        for part in parts.sort_values(["block", "place"]).itertuples(index=False):
            if part.is_start:
                member = Member()
            if member is None or not member.add(part.data):
                raise ValueError(f"damaged record in {part.path}")
            if member.whole:
                rows.append(record_row(member.content, with_payload))
                member = None
        if member:
            raise ValueError(f"unfinished record in {parts.path.iloc[0]}")
        return pd.DataFrame([row for row in rows if row], columns=[x.split()[0] for x in RECORDS.split(", ")])

    def named(frames: Iterator[pd.DataFrame], schema: str) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in schema.split(", ")]
        for frame in frames:
            yield frame.set_axis(names, axis=1)

    records = pieces.mapInPandas(lambda x: named(scan(x, False), RECORDS), RECORDS)
    divided = pieces.mapInPandas(lambda x: named(scan(x, True), FRAGMENTS), FRAGMENTS)
    return records.unionByName(divided.groupBy("path").applyInPandas(join_fragments, RECORDS))


def page_of(uri: str) -> Column:
    """The page id in a record's URI column."""
    return F.regexp_extract(uri, r"^urn:page:(-?\d+)$", 1).cast("long")


def archived_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page and reports each record as read back from the archives."""
    folder = new_folder(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).select(
        page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of("refers_to").alias("refers_to"),
        "target_uri",
    )
