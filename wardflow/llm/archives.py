"""Web archives (WARC) with a Zstandard dictionary of their own.

Each task writes one archive. Its first records train a dictionary, which
stands in front of the archive in a frame that plain readers skip. Then every
record is compressed by itself with that dictionary, so one record can be read
without the others and short ones still compress well.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import checkpoint_dir

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records that train an archive's dictionary, in bytes.
SAMPLE_BYTES = 2 << 20
LEVEL = 3
#: Shorter payloads are always stored.
SHORTEST_REVISIT = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id, url: str | None, payload: bytes, size: int, digest: str, refers_to, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header of its page, which tells
    the payload's size, but no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", "".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    if revisit:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"{root}/part-{task.partitionId():06d}.warc.zst"
        unfinished = f"{name}.{task.taskAttemptId()}"
        records = (record(*row, date) for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        first, size = [], 0
        for one in records:
            first.append(one)
            size += len(one)
            if size >= SAMPLE_BYTES:
                break
        if not first:
            return
        count = 0
        with store.open_output_stream(unfinished, compression=None) as out:
            dictionary = train_dictionary(first)
            if dictionary:
                data = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
            for part in (first, records):
                for one in part:
                    out.write(packer.compress(one))
                    count += 1
        # a repeated task replaces the archive by an equal one
        store.move(unfinished, name)
        yield pa.RecordBatch.from_arrays([pa.array([name.removeprefix(root + "/")]), pa.array([count], pa.int64())],
                                         ["file", "n_records"])
    return run


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """None if the records are too few or too short to learn from."""
    try:
        size = min(DICTIONARY_BYTES, sum(map(len, records)) // 8)
        return zstandard.train_dictionary(size, [r[:128 << 10] for r in records], k=200, d=8)
    except zstandard.ZstdError:
        return None


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and body of each record of an open archive, one at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    dictionary = zstandard.ZstdCompressionDict(file.read(size)) if magic == DICTIONARY_FRAME else None
    if not dictionary:
        file.seek(0)
    stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True)
    rest = b""
    while True:
        while b"\r\n\r\n" not in rest:
            more = stream.read(1 << 16)
            if not more:
                if rest:
                    raise ValueError("the archive ends inside a record")
                return
            rest += more
        head, _, rest = rest.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        parts, have, need = [rest], len(rest), int(fields["Content-Length"]) + 4
        while have < need:
            parts.append(more := stream.read(max(need - have, 1 << 16)))
            if not more:
                raise ValueError("the archive ends inside a record")
            have += len(more)
        whole = b"".join(parts)
        rest = whole[need:]
        yield fields, whole[:need - 4]


def _read(folder: str):
    page = lambda field: None if field in (None, "<urn:page:None>") else int(field[10:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with store.open_input_file(f"{root}/{name}") as file:
                    for fields, body in read_records(file):
                        http, _, payload = body.partition(b"\r\n\r\n")
                        size, digest = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"][5:]
                        if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{fields['WARC-Record-ID']} of {name} is damaged")
                        rows.append((page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                     page(fields.get("WARC-Refers-To"))))
                        if len(rows) == 10_000:
                            yield _batch(rows)
                            rows = []
                yield _batch(rows)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> tuple[str, DataFrame]:
    """Write one record per row; returns the folder and ``(file, n_records)``.

    The folder must be one that all executors share; by default it is a new one
    beside the checkpoints. Of equal payloads of at least ``SHORTEST_REVISIT``
    bytes only that of the largest id is stored and the others refer to it. A
    null payload is empty. A row without an id is always stored.
    """
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    copies = (rows.filter(F.col("size") >= SHORTEST_REVISIT).groupBy("digest")
              .agg(F.max("id").alias("stored"), F.count("*").alias("n")).filter("n > 1").select("digest", "stored"))
    refers_to = F.when(F.col("id") != F.col("stored"), F.col("stored"))
    marked = rows.join(copies, "digest", "left").select(
        "id", "url", F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"), "size", "digest",
        refers_to.alias("refers_to"))
    return folder, marked.mapInArrow(_write(folder, date), "file string, n_records long").checkpoint()


def read_archives(folder: str, files: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` of every record in the named files of ``folder``. Stored
    payloads are checked against their digests. One task reads the archives that a
    partition of ``files`` names; ``write_archives`` names one in each."""
    return files.select("file").mapInArrow(
        _read(folder), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
