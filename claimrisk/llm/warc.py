"""Web archives (WARC) compressed with Zstandard: one frame for each record, and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary of its records. Pages that
repeat an earlier payload are stored as revisits, which have headers only.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir, new_run_folder
from claimrisk.sources.tables import table_path

#: Shorter payloads are stored each time: a revisit would be no smaller.
LEAST_REPEATED_BYTES = 100
#: A task starts another archive beyond this size.
ARCHIVE_BYTES = 256 << 20
#: The dictionary is trained on the first records of an archive, up to so many bytes of them.
SAMPLE_BYTES, DICTIONARY_BYTES = 1 << 20, 16 << 10
#: Repeated payloads are looked up under so many keys, as one payload may fill a third of the pages.
SALTS = 32

DICTIONARY_MAGIC, FRAME_MAGIC = 0x184D2A5D, b"\x28\xb5\x2f\xfd"
_END = b"\r\n\r\n"
_RECORD = "record_id string, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to string"


class ArchiveError(ValueError):
    """An archive that is damaged or doesn't follow the format."""


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``refers_to`` with headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        # A blank or a line break in an address would end the header.
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items() if value is not None)]
    return "\r\n".join(lines).encode() + _END + block + _END


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple:
    """The fields of a record; raises ArchiveError if a header, a length or the digest is wrong."""
    head, _, rest = record.partition(_END)
    version, *lines = head.split(b"\r\n")
    if version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ArchiveError("it doesn't start with a WARC version")
    headers = _headers(lines)
    try:
        kind, own_id, length, digest = (headers[k] for k in ("warc-type", "warc-record-id", "content-length", "warc-payload-digest"))
    except KeyError as missing:
        raise ArchiveError(f"header {missing} is missing") from None
    if not length.isdecimal() or len(rest) != int(length) + len(_END) or not rest.endswith(_END):
        raise ArchiveError(f"the block has {len(rest) - len(_END)} bytes, not {length}")
    http, blank, payload = rest[: -len(_END)].partition(_END)
    size = _headers(http.split(b"\r\n")[1:]).get("content-length", "")
    digest = digest.removeprefix("sha256:")
    if not blank or not size.isdecimal():
        raise ArchiveError("the block has no HTTP headers with a length")
    if kind == "response" and (len(payload) != int(size) or hashlib.sha256(payload).hexdigest() != digest):
        raise ArchiveError("the payload doesn't have the stated length and digest")
    if kind == "revisit" and (payload or "warc-refers-to" not in headers):
        raise ArchiveError("a revisit must refer to a record and have no payload")
    if kind not in ("response", "revisit"):
        raise ArchiveError(f"records of type {kind} aren't known")

    def bare(urn: str | None) -> str | None:
        return urn.removeprefix("<urn:page:").removesuffix(">") if urn else None

    return bare(own_id), kind, headers.get("warc-target-uri"), payload if kind == "response" else None, int(size), digest, bare(headers.get("warc-refers-to"))


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=512, d=8)
    except zstandard.ZstdError:  # too few or too small records to learn from
        return None


def write_archive(file: BinaryIO, records: Iterator[bytes], most_bytes: int = ARCHIVE_BYTES) -> int:
    """Write records, each in a frame of its own, until they end or fill the archive; returns their number."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    shared = _dictionary(sample)
    if shared:
        file.write(struct.pack("<II", DICTIONARY_MAGIC, len(shared)) + shared.as_bytes())
    packer = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
    written = sum(file.write(packer.compress(record)) for record in sample)
    number = len(sample)
    while written < most_bytes and (record := next(records, None)) is not None:
        written += file.write(packer.compress(record))
        number += 1
    return number


def read_archive(file: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, a frame at a time."""
    data, shared = file.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        raw = file.read(struct.unpack("<I", data[4:])[0])
        raw = zstandard.ZstdDecompressor().decompress(raw) if raw.startswith(FRAME_MAGIC) else raw
        shared, data = zstandard.ZstdCompressionDict(raw), b""
    reader = zstandard.ZstdDecompressor(dict_data=shared)
    while data := data or file.read(1 << 20):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data and not (data := file.read(1 << 20)):
                raise ArchiveError("the last frame is cut off")
            try:
                parts.append(frame.decompress(data))
            except zstandard.ZstdError as error:
                raise ArchiveError(str(error)) from None
            data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Store each page as a record of an archive in ``folder``, which all executors must reach.

    Returns ``path`` and ``records`` of each archive. Of equal payloads of LEAST_REPEATED_BYTES
    or more, that with the smallest id is a response and the others revisit it. Every task writes
    archives under new names; those of a task that failed are in the folder, but not in the result.

    Null payloads are empty. A page without an id is stored without one, and no page refers to it
    unless its copies have none either; then all of them are responses, as are repeated rows.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= LEAST_REPEATED_BYTES)
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
    refers = F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    planned = salted.join(first, ["digest", "salt"], "left").select(
        F.col("id").cast("string"), "url", "payload", "digest", refers.cast("string").alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (record_bytes("" if i is None else i, u, p, d, r) for batch in batches for i, u, p, d, r in batch.itertuples(index=False))
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        while (record := next(records, None)) is not None:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as file:
                number = write_archive(file, _then(record, records))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [number]})

    return planned.mapInPandas(write, "path string, records long").checkpoint()


def _then(first: bytes, others: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from others


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives whose ``path`` is given, each checked; payloads can be left out.

    Raises ArchiveError, with the archive and the record, if one is damaged.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            rows, size, number = [], 0, 0
            with store.open_input_stream(name, compression=None) as file:
                try:
                    for number, record in enumerate(read_archive(file)):
                        found = parse_record(record)
                        rows.append(found if payloads else (*found[:3], None, *found[4:]))
                        size += len(record) if payloads else 200
                        if size >= 16 << 20:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                except ArchiveError as error:
                    raise ArchiveError(f"{path}, record {number + 1} or the next: {error}") from None
            yield pd.DataFrame(rows, columns=range(7))

    return archives.select("path").mapInPandas(read, _RECORD)


def page_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and say how each page is stored."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    archives = write_archives(pages, new_run_folder(ensure_checkpoint_dir(spark), "archives"))
    records = read_archives(archives, payloads=False)
    page_id, refers_to = (F.expr(f"try_cast({c} AS long)") for c in ("record_id", "refers_to"))
    return records.select(page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to"))
