"""Token ids on disk, each in as few bits as the vocabulary needs.

Documents are written in ascending ``doc_id`` order, each closed by an end id.
A file row is a block of whole documents: their ids, packed at a fixed bit
width, and where each document ends.  Since the width is fixed, numpy unpacks a
block in one go, and any token can be read from its offset without the rest.
Blocks carry their offset in the partition that wrote them; the partitions'
totals give the offset in the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.bpe import ID_TYPE, text_encoder
from clickpulse.llm.sharding import partition_bases

BLOCK_IDS = 262_144
BLOCKS = "part int, start long, n_ids long, width int, data binary, doc_ids array<long>, ends array<long>"
DOCUMENTS = "part int, doc_id long, start long, n_tokens long, ids binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """``width`` bits of each id, the lowest first."""
    bits = np.unpackbits(ids.astype(ID_TYPE).view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(data: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of packed ``data``, reading only their bytes."""
    if end <= start:
        return np.empty(0, ID_TYPE)
    first, skip = divmod(start * width, 8)
    found = np.frombuffer(data, np.uint8, -(-end * width // 8) - first, first)
    bits = np.unpackbits(found, count=skip + (end - start) * width, bitorder="little")[skip:].reshape(-1, width)
    whole = np.zeros((end - start, 32), np.uint8)
    whole[:, :width] = bits
    return np.packbits(whole, axis=1, bitorder="little").view(ID_TYPE).ravel()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode the texts of ``docs`` and write them to the new folder ``path``.

    A null text is written as its end id alone.  Null ids come first, and rows
    of equal id are ordered by text.
    """
    schema = docs.sparkSession.createDataFrame([], BLOCKS).schema

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        width = max(end_id, encoder.tokenizer.get_vocab_size() - 1).bit_length()
        end = np.array([end_id], ID_TYPE).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        waiting: list[tuple[int | None, bytes]] = []
        size = 0

        def block() -> pa.RecordBatch:
            nonlocal start, size, waiting
            ids = np.frombuffer(b"".join(x for _, x in waiting), ID_TYPE)
            ends = np.cumsum([len(x) // 4 for _, x in waiting])
            row = [part, start, len(ids), width, pack(ids, width), [k for k, _ in waiting], ends.tolist()]
            start, size, waiting = start + len(ids), 0, []
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], schema.names)

        for batch in batches:
            texts = encoder.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                waiting.append((doc_id, ids + end))
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield block()
        if waiting:
            yield block()

    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id", F.xxhash64("text"))
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(blocks, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document."""
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["data"], row["width"], 0, row["n_ids"])
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + starts),
                        pa.array(ends - starts),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids"],
                )

    bases = F.broadcast(partition_bases(blocks, "part", base="n_ids"))  # one row for each written partition
    return blocks.mapInArrow(documents, DOCUMENTS).join(bases, "part").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids"
    )


def read_tokens(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` to ``end`` (exclusive) of the whole table, from the blocks that hold them."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    first = F.col("base") + F.col("start")
    held = blocks.join(F.broadcast(partition_bases(blocks, "part", base="n_ids")), "part").where(
        (first < end) & (first + F.col("n_ids") > start)
    )
    rows = held.select(first.alias("first"), "n_ids", "width", "data").orderBy("first").collect()
    parts = [unpack(x.data, x.width, max(0, start - x.first), min(x.n_ids, end - x.first)) for x in rows]
    return np.concatenate(parts) if parts else np.empty(0, ID_TYPE)
