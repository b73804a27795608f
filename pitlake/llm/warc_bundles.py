"""Web pages as WARC records in seekable Zstandard archives.

Pages with equal payloads are stored once: the one with the largest id is a
``response`` record and the others are ``revisit`` records that name it. Records
are grouped into independent Zstandard frames. A skippable frame at the end
lists every frame's compressed and plain size (the public seekable format), so
a reader jumps to a frame, unpacks it alone and finds a record at its offset there.
"""

from __future__ import annotations

import base64
import re
import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.common import ship_with_tasks

ship_with_tasks(__name__)

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, ARCHIVE_BYTES = 1 << 20, 64 << 20
RECORD_ID = "urn:page:"
# Pages carry no fetch time; a fixed date keeps archives the same from run to run.
RECORD_DATE = "1970-01-01T00:00:00Z"


def warc_record(page_id, url, digest: str, payload: bytes, refers_to, is_revisit: bool) -> bytes:
    """One WARC/1.1 record; a revisit has no payload but keeps its digest and length."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        "Content-Type: text/html",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if is_revisit:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"" if is_revisit else payload
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and body of the record that begins at ``at``, and where the next one begins."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    stop = end + 4 + int(head["Content-Length"])
    return head, data[end + 4 : stop], stop + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and plain size of every frame."""
    rows = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(rows)) + rows


def read_frames(file) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of an open archive, from its seek table."""
    size = file.size()
    n, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE or flags:
        raise ValueError("not a seekable archive")
    rows, at, out = file.read_at(8 * n, size - 9 - 8 * n), 0, []
    for packed, _ in struct.iter_unpack("<II", rows):
        out.append((at, packed))
        at += packed
    return out


def read_page(file, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and body of one record of an open archive; only its frame is read and unpacked."""
    import zstandard

    at, packed = read_frames(file)[frame]
    return parse_record(zstandard.ZstdDecompressor().decompress(file.read_at(packed, at)), offset)[:2]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``.

    Returns the index: ``(path, page_id, frame, offset)``, the offset being that in
    the plain frame. It is kept as Parquet in ``index`` beside the archives, for :func:`read_page` in later sessions.
    ``folder`` is a URI or path that every machine reaches, without an index so far. A null html is an
    empty payload. A null id never becomes the stored copy unless all ids of a payload
    are null; then all its records are responses. Repeated rows are all written, each as a response
    if its id is the largest. Other columns are ignored. A task that runs again writes the same files again.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    stored = rows.groupBy("digest").agg(F.max("page_id").alias("stored_id")).withColumnRenamed("digest", "stored_digest")
    placed = rows.join(stored, F.col("digest") == F.col("stored_digest"), "left").select("page_id", "url", "html", "digest", "stored_id")

    def write(parts):
        import zstandard
        from pyarrow.fs import FileSystem
        from pyspark import TaskContext

        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task, packer, archives, out = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=3), 0, None
        frame, frame_size, frames, index = [], 0, [], []

        def close_frame():
            nonlocal frame, frame_size
            packed = packer.compress(b"".join(frame))
            out.write(packed)
            frames.append((len(packed), frame_size))
            frame, frame_size = [], 0

        def close_archive():
            nonlocal out, frames, index
            if frame:
                close_frame()
            out.write(seek_table(frames))
            out.close()
            done = pa.RecordBatch.from_pylist(index, pa.schema([("path", pa.string()), ("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int64())]))
            out, frames, index = None, [], []
            return done

        for part in parts:
            for page_id, url, html, digest, stored_id in zip(part.column("page_id").to_pylist(), part.column("url").to_pylist(), part.column("html").cast(pa.binary()), part.column("digest").to_pylist(), part.column("stored_id").to_pylist()):
                if out is None:
                    path = f"{root}/pages-{task:06d}-{archives:04d}.warc.zst"
                    out, archives = store.open_output_stream(path, compression=None), archives + 1
                revisit = stored_id is not None and page_id != stored_id
                record = warc_record(page_id, url, base64.b32encode(bytes.fromhex(digest)).decode(), html.as_py(), stored_id, revisit)
                index.append({"path": path, "page_id": page_id, "frame": len(frames), "offset": frame_size})
                frame.append(record)
                frame_size += len(record)
                if frame_size >= FRAME_BYTES:
                    close_frame()
                    if sum(f[0] for f in frames) >= ARCHIVE_BYTES:
                        yield close_archive()
        if out is not None:
            yield close_archive()

    # Sorted rows make a task that runs again write the same bytes.
    index = placed.sortWithinPartitions("page_id", "digest").mapInArrow(write, "path string, page_id long, frame int, offset long")
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read every archive named in ``index`` frame by frame.

    Returns per record ``page_id``, ``url``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.
    """

    def read(parts):
        import zstandard
        from pyarrow.fs import FileSystem

        store, unpacker = FileSystem.from_uri(folder)[0], zstandard.ZstdDecompressor()
        number = lambda uri: int(uri[1 + len(RECORD_ID) : -1]) if len(uri) > 2 + len(RECORD_ID) else None
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for part in parts:
            for path in part.column("path").to_pylist():
                with store.open_input_file(path) as file:
                    for at, packed in read_frames(file):
                        data, offset, rows = unpacker.decompress(file.read_at(packed, at)), 0, []
                        while offset < len(data):
                            head, body, offset = parse_record(data, offset)
                            kind = head["WARC-Type"]
                            rows.append(
                                {
                                    "page_id": number(head["WARC-Record-ID"]),
                                    "url": head.get("WARC-Target-URI"),
                                    "payload": None if kind == "revisit" else body,
                                    "payload_bytes": int(head["WARC-Payload-Length"]),
                                    "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                                    "record_type": kind,
                                    "refers_to": number(head["WARC-Refers-To"]) if kind == "revisit" else None,
                                }
                            )
                        yield pa.RecordBatch.from_pylist(rows, schema)

    # A fixed number of partitions: the short list of paths would otherwise end in one task, which then reads everything.
    paths = index.select("path").distinct().repartition(2 * index.sparkSession.sparkContext.defaultParallelism, "path")
    return paths.mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")
