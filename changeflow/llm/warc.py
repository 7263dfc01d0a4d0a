"""WARC archives written by Spark tasks, and a data source that reads them with pushed-down filters.

Archives are compressed record by record.  Each record's gzip header carries an
``sl`` field (the lengths that the WARC standard recommends for skipping), so a
reader that does not want a record moves on without inflating it.  The reader
inflates the head of a record first, tests the pushed-down predicates on it, and
inflates the payload only if the record is wanted and its payload is asked for.
"""

from __future__ import annotations

import base64
import struct
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from changeflow.llm.batches import text_slices
from changeflow.llm.shared_files import new_file, open_folder, stored

HEAD_BYTES = 4096
BATCH_BYTES = 4_000_000
GZIP = struct.Struct("<4sIBBH2sHII")  # magic and flags, time, flags, system, extra: id, size, lengths
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Columns that hold one WARC header each, and so can be tested before the payload is read.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
RECORDS = (", ".join(f"{c} string" for c in HEADERS)
           + ", headers map<string,string>, http_headers map<string,string>, payload binary")


def sha1_digest(data: bytes) -> str:
    """The digest as WARC writes it, without its ``sha1:`` label."""
    import hashlib

    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def base32(digits: str) -> Column:
    """A column of 40 hexadecimal digits as WARC writes digests."""
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member that tells its own compressed and plain length."""
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": str(len(block))}.items()]
    data = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(3, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(data) + deflate.flush()
    size = GZIP.size + len(body) + 8
    return (GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(data) & 0xFFFFFFFF)
            + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page: a response, or a revisit if a later page has the same payload.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id (of repeated ids, the later row) holds the payload, and the
    others refer to it.  Smaller payloads are always written out.  A null html
    is an empty payload.  Both kinds carry the digest and, as the HTTP
    ``Content-Length``, the length of the full payload.  A record is named
    ``urn:page:<id>:<row>``.  The pages are numbered once and stored under
    ``folder``, so that a revisit names its response as the response is written.
    """
    html = F.coalesce(pages[html_col].cast("string"), F.lit(""))
    numbered = stored(pages.select(pages[id_col].alias("id"), F.monotonically_increasing_id().alias("row"),
                                   pages[url_col].alias("url"), html.alias("html")), f"{folder}/numbered")
    rows = numbered.select(F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
                                    F.lit(":"), "row", F.lit(">")).alias("record_id"),
                           F.struct("id", "row").alias("place"), "url", "html",
                           F.when(F.octet_length("html") >= min_bytes, F.sha2("html", 256)).alias("same"))
    latest = stored(rows.groupBy("same").agg(F.max(F.struct("place", "record_id")).alias("latest"),
                                             F.count("*").alias("pages"))
                    .where("same is not null and pages > 1")
                    .select("same", F.col("latest.record_id").alias("response")), f"{folder}/repeated")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name = None, None
        for part in text_slices(batches, "html"):
            for row in part.to_pylist():
                payload = row["html"].encode()
                revisit = row["response"] not in (None, row["record_id"])
                headers = {"WARC-Type": "revisit" if revisit else "response",
                           "WARC-Record-ID": row["record_id"], "WARC-Date": date,
                           "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
                           "Content-Type": "application/http;msgtype=response"}
                if row["url"]:
                    headers["WARC-Target-URI"] = "".join(row["url"].split())
                if revisit:
                    headers |= {"WARC-Refers-To": row["response"], "WARC-Profile": PROFILE}
                http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                        f"Content-Length: {len(payload)}\r\n\r\n").encode()
                if out is None:
                    files, path, name = new_file(folder, ".warc.gz")
                    out = files.open_output_stream(path, compression=None)
                out.write(record(headers, http if revisit else http + payload))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])

    (rows.join(latest, "same", "left").select("record_id", "response", "url", "html")
     .mapInArrow(write, "file string").write.parquet(f"{folder}/manifest"))


def parse_headers(data: bytes) -> dict[str, str]:
    """Header names in lower case; the first line (version or status) is left out."""
    pairs = (line.split(":", 1) for line in data.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


class Member:
    """One record of an archive, inflated only as far as it is read."""

    def __init__(self, source, path: str):
        self.source = source
        head = source.read(GZIP.size)
        if len(head) < GZIP.size or head[:4] != b"\x1f\x8b\x08\x04" or head[12:14] != b"sl":
            raise ValueError(f"{path}: a record does not tell its length")
        self.left = GZIP.unpack(head)[7] - GZIP.size
        self.inflate = zlib.decompressobj(-zlib.MAX_WBITS)
        self.data = b""

    def until(self, mark: bytes) -> bytes:
        """Everything up to ``mark``, which is left out."""
        while mark not in self.data and self.more():
            pass
        found, _, self.data = self.data.partition(mark)
        return found

    def more(self) -> bool:
        some = self.source.read(min(self.left, HEAD_BYTES))
        self.left -= len(some)
        self.data += self.inflate.decompress(some)
        return bool(some) and not self.inflate.eof

    def rest(self, size: int) -> bytes:
        """The next ``size`` bytes."""
        some = self.source.read(self.left)
        self.left = 0
        return (self.data + self.inflate.decompress(some))[:size]

    def skip(self) -> None:
        self.source.seek(self.source.tell() + self.left)


class Archive(InputPartition):
    def __init__(self, path: str):
        self.path = path


class ArchiveReader(DataSourceReader):
    """Reads each archive in one task."""

    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns = folder, columns
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In)) and len(test.attribute) == 1 and test.attribute[0] in HEADERS:
                values = test.value if isinstance(test, In) else [test.value]
                self.wanted.append((test.attribute[0], set(values)))
            else:
                yield test

    def partitions(self) -> list[Archive]:
        import pyarrow.parquet as pq

        files, path = open_folder(self.folder)
        if files.get_file_info(f"{path}/manifest").type != fs.FileType.NotFound:
            listed = pq.read_table(f"{path}/manifest", filesystem=files, columns=["file"])
            return [Archive(f"{path}/{name}") for name in listed["file"].to_pylist()]
        return [Archive(f.path) for f in files.get_file_info(fs.FileSelector(path))
                if f.path.endswith(".warc.gz")]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # what Spark asks for when there are no archives
            return
        files, _ = open_folder(self.folder)
        rows, held, end = [], 0, files.get_file_info(partition.path).size
        with files.open_input_file(partition.path) as source:
            while source.tell() < end:
                member = Member(source, partition.path)
                headers = parse_headers(member.until(b"\r\n\r\n"))
                row = {c: headers.get(h) for c, h in HEADERS.items()}
                if all(row[c] in values for c, values in self.wanted):
                    row["headers"] = list(headers.items())
                    if "http_headers" in self.columns or "payload" in self.columns:
                        http = member.until(b"\r\n\r\n")
                        row["http_headers"] = list(parse_headers(http).items())
                        if "payload" in self.columns:
                            row["payload"] = member.rest(int(headers["content-length"]) - len(http) - 4)
                    rows.append([row.get(c) for c in self.columns])
                    held += len(row.get("payload") or b"") + HEAD_BYTES
                member.skip()
                if held > BATCH_BYTES:
                    yield self.batch(rows)
                    rows, held = [], 0
        if rows:
            yield self.batch(rows)

    def batch(self, rows: list[list]) -> pa.RecordBatch:
        kinds = {"payload": pa.binary()} | dict.fromkeys(["headers", "http_headers"],
                                                         pa.map_(pa.string(), pa.string()))
        return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(c, pa.string()))
                                           for c, v in zip(self.columns, zip(*rows))], self.columns)


class WarcArchives(DataSource):
    """``spark.read.format("warc").schema(columns).load(folder)``; the schema says what is decoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], schema.names)


def read_archives(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The named columns (default: all) of every record in the folder's archives.

    Where ``write_archives`` left a manifest, only the archives that it lists are
    read, as failed attempts of a task leave files too.
    Equality and IN tests on ``record_id``, ``record_type``, ``target_uri``,
    ``payload_digest`` and ``refers_to`` are answered from the record's head.
    """
    spark.dataSource.register(WarcArchives)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    all_columns = StructType.fromDDL(RECORDS)
    kept = StructType([all_columns[c] for c in columns]) if columns else all_columns
    return spark.read.format("warc").schema(kept).load(folder)
