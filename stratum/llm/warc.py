"""Web archives with a shared dictionary: Zstandard-compressed WARC files.

Each file begins with a skippable frame that holds a dictionary trained on the file's own
records; every record is then a frame of its own. A page whose payload another page
repeats is stored as a revisit record that refers to that page.

Spark's text writer stores the frames as they are, through its commit protocol and on any file
system it knows: a file is the dictionary frame followed by records, and the line separator
is an empty skippable frame, which readers of the format pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic number of the skippable frame that holds a dictionary, and an empty skippable frame.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def sha1_base32(hexadecimal: str) -> str:
    """A hexadecimal SHA-1 in the base-32 form that archives use."""
    return base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, revisit: bool) -> bytes:
    """A WARC record; a revisit has no payload but keeps the size and digest of the original's."""
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", name(page_id)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("Content-Type", "text/html; charset=utf-8"),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Payload-Length", size),
        ("Content-Length", 0 if revisit else len(payload)),
    ]
    if url is not None:
        fields.insert(3, ("WARC-Target-URI", url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", name(refers_to))]
    head = "".join(f"{key}: {value}\r\n" for key, value in fields)
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", b"" if revisit else payload, b"\r\n\r\n"])


def train_dictionary(records: list[bytes], size: int) -> bytes:
    """A dictionary of about `size` bytes, or an empty one where the records are too few or too small."""
    try:
        return zstandard.train_dictionary(size, records, level=3).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, dictionary_bytes: int = 64 << 10, sample_bytes: int = 4 << 20) -> None:
    """Archive all `pages` (`page_id`, `url`, `html`) below the new folder `path`, one file per partition.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, that with the largest
    `page_id` is stored and the others refer to it; rows repeated with that id are all stored.
    NULL html is an empty payload; NULL ids never win. A file's dictionary is trained on its
    first `sample_bytes` of records; this changes its size, not its content.
    """
    digested = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    digested = digested.withColumn("digest", F.unhex(F.sha1("payload"))).withColumn("size", F.octet_length("payload").cast("long"))
    originals = pages.select(F.unhex(F.sha1(F.coalesce(F.col("html").cast("binary"), F.lit(b"")))).alias("digest"), "page_id")
    originals = originals.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("original"))
    planned = digested.join(originals, "digest").select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), F.hex("digest").alias("digest"), "size", "original", revisit.alias("revisit")
    )

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, compressor = [], 0, None

        def frames() -> Iterator[bytes]:
            nonlocal compressor
            if compressor is None:
                dictionary = train_dictionary(waiting, dictionary_bytes)
                yield struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
                options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
                compressor = zstandard.ZstdCompressor(level=3, **options)
            yield from map(compressor.compress, waiting)
            waiting.clear()

        for batch in batches:
            for row in batch.to_pylist():
                waiting.append(record(row["page_id"], row["url"], row["payload"], sha1_base32(row["digest"]), row["size"], row["original"], row["revisit"]))
                held += len(waiting[-1])
                if held >= sample_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array(frames(), pa.binary())], names=["frame"])
                    held = 0
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(frames(), pa.binary())], names=["frame"])

    frames = planned.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", SEPARATOR.decode()).text(path)


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and content of each record in an archive, its dictionary frame included if it has one."""
    magic, size = struct.unpack("<II", stream.read(8))
    options = {}
    if magic == DICTIONARY_MAGIC:
        if dictionary := stream.read(size):
            options["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
    else:
        stream.seek(0)
    lines = io.BufferedReader(zstandard.ZstdDecompressor(**options).stream_reader(stream, read_across_frames=True), 1 << 20)
    while version := lines.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while line := lines.readline().decode().rstrip("\r\n"):
            key, _, value = line.partition(": ")
            fields[key] = value
        content = lines.read(int(fields["Content-Length"]))
        lines.read(4)
        yield fields, content


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per archived record, read from the files below `path`; `payload` is NULL for revisits or if not wanted."""

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        schema = pa.schema(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]))
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, body in read_records(io.BytesIO(content.as_buffer())):
                    revisit = fields["WARC-Type"] == "revisit"
                    url = fields.get("WARC-Target-URI")
                    rows.append({
                        "page_id": number(fields["WARC-Record-ID"]),
                        "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
                        "record_type": fields["WARC-Type"],
                        "refers_to": number(fields.get("WARC-Refers-To")),
                        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(body),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(body).digest()).decode(),
                        "payload": body if payload and not revisit else None,
                    })
                    held += len(body) if payload else 256
                    if held >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInArrow(parse, RECORDS)
