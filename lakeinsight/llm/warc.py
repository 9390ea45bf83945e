"""Web archives in WARC files compressed with Zstandard and a shared dictionary.

Each file begins with a skippable frame that holds its dictionary; after that, every record is a frame of its own.
Tasks write files into the shared folder under names that no other attempt uses and return a list of them, so
files of lost or repeated tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeinsight.llm.stored import python_ready, stored
from lakeinsight.session import run_folder

DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
#: The profile of a revisit record whose payload equals an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_record(number: object, url: str, date: str, payload: bytes, refers_to: object = None) -> bytes:
    """A response record, or a revisit record that names the response with the same payload and leaves it out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{number}>", "WARC-Date": date,
              "WARC-Target-URI": "".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields (names in lower case), payload and full payload length; ValueError if the record is not sound."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not found or not version.startswith("WARC/1.") or not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        raise ValueError("not a WARC record")
    if int(fields["content-length"]) != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not {fields['content-length']} bytes long")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
    if fields["warc-type"] == "response":
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if size != len(payload) or fields.get("warc-payload-digest", digest) != digest:
            raise ValueError(f"{fields['warc-record-id']}: the payload is not what its header says")
    return fields, payload, size


def write_archive(out: BinaryIO, records: Iterator[bytes], sample: int = 1 << 20, level: int = 3) -> int:
    """Write records to a file and return their number; the dictionary is made from the first ``sample`` bytes."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= sample:
            break
    options = {}
    if len(first) >= 16:
        try:
            made = zstandard.train_dictionary(1 << 15, [r[:1 << 15] for r in first], k=200, d=8)
            data = made.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            options = {"dict_data": made}
        except zstandard.ZstdError:  # too little in common
            pass
    pack, n = zstandard.ZstdCompressor(level=level, **options), 0
    for part in (first, records):
        for record in part:
            out.write(pack.compress(record))
            n += 1
    return n


def read_archive(source: BinaryIO, chunk: int = 1 << 15) -> Iterator[bytes]:
    """The records of a file, one frame at a time; ValueError if it ends inside one."""
    data, options = source.read(8), {}
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        words = source.read(struct.unpack("<I", data[4:])[0])
        if words[:4] == struct.pack("<I", ZSTD_FRAME):
            words = zstandard.ZstdDecompressor().decompress(words)
        data, options = b"", {"dict_data": zstandard.ZstdCompressionDict(words)}
    unpack = zstandard.ZstdDecompressor(**options)
    while data := data or source.read(chunk):
        frame, parts = unpack.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := source.read(chunk)):
                raise ValueError("the archive ends inside a record")
        data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = 0,
                   date: str = "2025-01-01T00:00:00Z", file_bytes: int = 1 << 30) -> DataFrame:
    """Archive every page and return the files (path, records). Null pages have an empty payload.

    Of pages with equal payloads of at least ``least`` bytes, that with the smallest id is a response, the others
    are revisits of it. Rows that share an id are records of their own with that id. A task writes one file, and starts another
    after ``file_bytes`` of records; ``spark.sql.files.maxPartitionBytes`` says how much a task reads.
    """
    from pyarrow.fs import FileSystem

    spark = pages.sparkSession
    python_ready(spark)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), html.alias("html"), F.sha1(html).alias("sha"))
    again = stored(rows.where(F.octet_length("html") >= least).groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("sha", "first"), "repeated")
    rows = rows.join(again, "sha", "left").select("id", "url", "html", F.expr("if(id = first, null, cast(first as string))").alias("first"))
    folder = run_folder(spark, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        rows = (r for batch in batches for r in batch.itertuples(index=False))

        def records(row) -> Iterator[bytes]:
            size = 0
            while row is not None:
                yield (record := write_record(row.id, row.url, date, row.html.encode("utf-8", "replace"), row.first))
                size += len(record)
                row = next(rows, None) if size < file_bytes else None

        for row in rows:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                n = write_archive(out, records(row))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    return stored(rows.mapInPandas(write, "path string, records long"), "archive-list")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of archives (column ``path``): ids, type, payload and its full length and digest. Unsound records fail."""
    from pyarrow.fs import FileSystem

    python_ready(files.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["record_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        for path in (p for batch in batches for p in batch["path"]):
            store, at = FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(at, compression=None) as source:
                for record in read_archive(source):
                    fields, payload, full = read_record(record)
                    plain = lambda k: fields[k].removeprefix("<urn:page:").removesuffix(">") if k in fields else None
                    rows.append((plain("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], plain("warc-refers-to"),
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:"), full, payload))
                    size += len(payload)
                    if size > 1 << 24:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    return files.select("path").repartition(max(1, files.count()), F.xxhash64("path")).mapInPandas(
        read, "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary")
