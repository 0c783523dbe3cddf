"""WARC archives as seekable Zstandard bundles with an index of record identifiers."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import broadcast_if_small, staged
from tidewater.session import job_folder

#: Payloads of fewer bytes are always stored whole.
LEAST_SHARED = 100
FRAME_BYTES = 1 << 20
FRAMES_PER_TASK = 8
#: Of the seekable Zstandard format: the magic number of a skippable frame and that of the footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "path string, frame int, record_ids array<string>, offsets array<bigint>"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, html string"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record for each row ``(page_id, url, html)`` and return the index of the bundles.

    Every partition becomes a bundle of independent frames of about 1 MB with a seek table at its end.
    The index has a row for each frame: ``path``, ``frame``, ``record_ids`` and the ``offsets`` at which
    they start in the unpacked frame.  A repeated task writes a new file; only files in the index count.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest page_id is stored as a response and
    the others as revisits that refer to it; rows that repeat that page_id are responses too.  Null html is an
    empty payload and a null url an empty address; a row without page_id never lends its payload to one
    that has an id.  Other columns are left out.  An empty table gives an empty index.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("html"))
    digest = F.sha2("html", 256)
    copies = rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy(digest.alias("shared")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    copies = copies.where("n > 1").select("shared", "first_id").checkpoint()
    marked = rows.join(broadcast_if_small(copies), digest == F.col("shared"), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return staged(marked.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(lambda batches: _bundle(batches, folder, date), INDEX), "warc-index")


def read_warc(index: DataFrame) -> DataFrame:
    """Read the records of the frames in the index: one row each, html null for revisits.

    Size and digest of a response are those of the payload as read; a revisit states those of the page it refers to.
    To look up single records, filter the index by ``record_ids`` first: only their frames are read.
    """
    return index.repartition(index.count() // FRAMES_PER_TASK + 1, "path", "frame").mapInArrow(_records, RECORDS)


def _record(page_id: int | None, url: str, html: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}"]
    head += [f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~')}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {record_id(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record: str | None) -> int | None:
    digits = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _bundle(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write the rows of a task to one file and yield its index."""
    files, root = FileSystem.from_uri(folder)
    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
    packer = zstandard.ZstdCompressor()
    sizes: list[tuple[int, int]] = []
    index: list[tuple] = []
    frame, ids, offsets = bytearray(), [], []
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/{path.rpartition('/')[2]}", compression=None) as out:

        def close_frame() -> None:
            packed = packer.compress(bytes(frame))
            out.write(packed)
            index.append((path, len(sizes), list(ids), list(offsets)))
            sizes.append((len(packed), len(frame)))
            frame.clear(), ids.clear(), offsets.clear()

        for batch in batches:
            for row in batch.to_pylist():
                ids.append(record_id(row["page_id"]))
                offsets.append(len(frame))
                frame += _record(row["page_id"], row["url"], row["html"], row["refers_to"], date)
                if len(frame) >= FRAME_BYTES:
                    close_frame()
        if ids:
            close_frame()
        table = b"".join(struct.pack("<II", *size) for size in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
        out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
    columns = list(zip(*index)) or [[], [], [], []]
    types = [pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64())]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["path", "frame", "record_ids", "offsets"])


def read_frame(path: str, frame: int) -> bytes:
    """Unpack one frame of a bundle, found by the seek table at its end."""
    files, name = FileSystem.from_uri(path)
    with files.open_input_file(name) as source:
        end = source.size()
        frames, _, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        sizes = list(struct.iter_unpack("<II", source.read_at(8 * frames, end - 9 - 8 * frames)))
        packed = source.read_at(sizes[frame][0], sum(size for size, _ in sizes[:frame]))
        return zstandard.ZstdDecompressor().decompress(packed, max_output_size=sizes[frame][1])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in (x.split() for x in RECORDS.split(", "))])
    for batch in batches:
        for row in batch.to_pylist():
            data = read_frame(row["path"], row["frame"])
            ends = [*row["offsets"][1:], len(data)]
            yield pa.RecordBatch.from_pylist([_parsed(data[a:b]) for a, b in zip(row["offsets"], ends)], schema)


def _parsed(record: bytes) -> dict:
    head, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    row = {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"]}
    if row["record_type"] == "response":
        return row | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "html": payload.decode("utf-8", "surrogatepass")}
    length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:] if line)["Content-Length"]
    return row | {"refers_to": _page_id(fields["WARC-Refers-To"]), "payload_bytes": int(length), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages under the shared folder and report every record as read back."""
    index = write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), job_folder(spark, "warc"))
    return read_warc(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
