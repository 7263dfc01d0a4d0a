"""Token ids as length-delimited binary records with a separate offset index.

A data file is a row of records in ascending document order.  A record is

    length   u64   bytes of data
    check    u32   masked CRC-32 of the length
    data           doc_id i64, a null flag u8, then the ids (u16 or u32)
    check    u32   masked CRC-32 of the data

all little-endian.  The index beside it holds each record's byte offset as u64,
so a training job can read the records in any order.  The masking (rotate right
by 15 bits, add a constant) keeps a checksum of data that itself holds
checksums from being trivial.

Every attempt of a task writes files under names of its own, and the manifest,
a Parquet table, lists those of the attempts that counted.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from changeflow.llm.batches import keyed_texts, text_slices
from changeflow.llm.shared_files import new_file, open_folder
from changeflow.llm.tokens import ID, word_tokenizer

MASK_DELTA = 0xA282EAD8
HEAD = struct.Struct("<QI")
CHECK = struct.Struct("<I")
KEY = struct.Struct("<qB")
READ_BYTES = 4_000_000
MANIFEST = "place int, file string, offsets string, width int, records bigint, tokens bigint"
RECORDS = "doc_id bigint, start bigint, n_tokens bigint, tokens binary"


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record."""
    data = KEY.pack(doc_id or 0, doc_id is None) + ids.tobytes()
    size = len(data).to_bytes(8, "little")
    return size + CHECK.pack(masked_crc(size)) + data + CHECK.pack(masked_crc(data))


def unframe(source, at: int) -> bytes:
    """The data of the record at the reader's place ``at``, checked."""
    size, check = HEAD.unpack(source.read(HEAD.size))
    if masked_crc(size.to_bytes(8, "little")) != check:
        raise ValueError(f"damaged length at byte {at}")
    data = source.read(size)
    if len(data) != size or masked_crc(data) != CHECK.unpack(source.read(CHECK.size))[0]:
        raise ValueError(f"damaged record at byte {at}")
    return data


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                        id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending id order.

    A null text is empty and holds the end id alone; rows with a null id come
    first, and rows that share an id are ordered by their text.  Other columns
    are left behind.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = word_tokenizer(tokenizer_path)
        width = 2 if max(tokenizer.library.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        kind, offsets, at, tokens = np.dtype(f"<u{width}"), [], 0, 0
        files, path, name = new_file(folder, ".records")
        with files.open_output_stream(path) as out:
            for rows in text_slices(batches):
                for doc_id, ids in zip(rows["doc_id"].to_pylist(),
                                       tokenizer.packed(rows["text"].to_pylist())):
                    record = frame(doc_id, np.append(ids, end_id).astype(kind))
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    tokens += len(ids) + 1
        _, index_path, index = new_file(folder, ".index")
        with files.open_output_stream(index_path) as out:
            out.write(np.array(offsets, "<u8").tobytes())
        row = [TaskContext.get().partitionId(), name, index, width, len(offsets), tokens]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[0]], pa.int32()), pa.array([name]), pa.array([index]),
             pa.array([width], pa.int32()), pa.array([len(offsets)]), pa.array([tokens])],
            ["place", "file", "offsets", "width", "records", "tokens"])

    ordered = (keyed_texts(docs, id_col, text_col).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


class RecordFile(InputPartition):
    """One data file, and how many ids the files before it hold."""

    def __init__(self, file: str, width: int, start: int):
        self.file, self.width, self.start = file, width, start


class TokenRecordReader(DataSourceReader):
    """Reads each file in one task."""

    def __init__(self, folder: str, files: list[RecordFile]):
        self.folder, self.files = folder, files

    def partitions(self) -> list[RecordFile]:
        return self.files

    def read(self, partition: RecordFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # what Spark asks for when there are no files
            return
        files, path = open_folder(self.folder)
        start, at, rows, held = partition.start, 0, [], 0
        with files.open_input_stream(f"{path}/{partition.file}", buffer_size=1 << 20) as source:
            end = files.get_file_info(f"{path}/{partition.file}").size
            while at < end:
                data = unframe(source, at)
                at += HEAD.size + len(data) + CHECK.size
                doc_id, null = KEY.unpack_from(data)
                ids = np.frombuffer(data, f"<u{partition.width}", offset=KEY.size)
                rows.append((None if null else doc_id, start, len(ids), ids.astype(ID).tobytes()))
                start, held = start + len(ids), held + len(ids) * ID.itemsize
                if held > READ_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
        if rows:
            yield as_batch(rows)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["doc_id", "start", "n_tokens", "tokens"])


class TokenRecords(DataSource):
    """``spark.read.format("token_records").load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "token_records"

    def schema(self) -> str:
        return RECORDS

    def reader(self, schema: StructType) -> TokenRecordReader:
        import pyarrow.parquet as pq

        files, path = open_folder(self.options["path"])
        listed = pq.read_table(f"{path}/manifest", filesystem=files).sort_by("place").to_pylist()
        parts, start = [], 0
        for row in listed:
            parts.append(RecordFile(row["file"], row["width"], start))
            start += row["tokens"]
        return TokenRecordReader(self.options["path"], parts)


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder: ``doc_id``, ``start`` (ids of all records before it),
    ``n_tokens`` and ``tokens`` (the ids as little-endian 32-bit integers)."""
    spark.dataSource.register(TokenRecords)
    return spark.read.format("token_records").load(folder)
