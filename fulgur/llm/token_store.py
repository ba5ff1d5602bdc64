"""Token ids in files from which any single id can be read.

An id is split into chunks of eight bits, one level for each. All ids have a
chunk in the first level; a bitmap marks those that go on in the next, and a
directory of counts for every 512 bits of it tells where. Reading the id at any
position takes one step for each of its chunks, with no block to decode.

Documents are stored in ascending doc_id order. A segment holds whole documents
and is one row of a Parquet table, so any store that Spark writes to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm.tables import read, running_base, whole_text
from fulgur.llm.tokens import encoder, tokenizer_file
from fulgur.session import work_path

#: A segment is closed once it holds this many ids.
SEGMENT_IDS = 1 << 18
BLOCK = 512

SEGMENT = ("part int, segment int, part_start bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
           "n_ids bigint, levels array<binary>, goes_on array<binary>, ranks array<binary>")


class AddressableIds:
    """Ids as levels of chunks, with bitmaps and rank directories."""

    def __init__(self, levels: list[bytes], goes_on: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.goes_on = [np.frombuffer(x, np.uint8) for x in goes_on]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        levels, goes_on, ranks, rest = [], [], [], ids.astype(np.uint32)
        while True:
            levels.append(rest.astype(np.uint8).tobytes())
            more = rest > 0xFF
            if not more.any():
                return levels, goes_on, ranks
            goes_on.append(np.packbits(more, bitorder="little").tobytes())
            counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64)
            ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
            rest = rest[more] >> 8

    def __len__(self) -> int:
        return len(self.levels[0])

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        value = int(self.levels[0][at])
        for level, (bits, ranks) in enumerate(zip(self.goes_on, self.ranks), 1):
            if not bits[at >> 3] >> (at & 7) & 1:
                break
            block = at // BLOCK
            before = np.unpackbits(bits[block * BLOCK // 8:(at >> 3) + 1], bitorder="little")[:at - block * BLOCK]
            at = int(ranks[block]) + int(before.sum())
            value |= int(self.levels[level][at]) << 8 * level
        return value

    def all(self) -> np.ndarray:
        """All ids in order."""
        rest = self.levels[-1].astype("<u4")
        for level, bits in zip(self.levels[-2::-1], self.goes_on[::-1]):
            ids = level.astype("<u4")
            ids[np.unpackbits(bits, count=len(ids), bitorder="little").astype(bool)] |= rest << np.uint32(8)
            rest = ids
        return rest


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of every whole text, each document closed by ``end_id``, to ``path``.

    Null texts count as empty and a null doc_id comes first. Rows that share a
    doc_id stand next to each other. Only doc_id and text are read.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, part = encoder(tokenizer), TaskContext.get().partitionId()
        held, doc_ids, lengths, state = [], [], [], {"segment": 0, "start": 0}

        def close() -> pa.RecordBatch:
            levels, goes_on, ranks = AddressableIds.pack(np.frombuffer(b"".join(held), tool.dtype))
            row = {"part": part, "segment": state["segment"], "part_start": state["start"], "doc_ids": list(doc_ids),
                   "doc_lengths": list(lengths), "n_ids": sum(lengths), "levels": levels, "goes_on": goes_on,
                   "ranks": ranks}
            state.update(segment=state["segment"] + 1, start=state["start"] + sum(lengths))
            for x in (held, doc_ids, lengths):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                piece = batch.slice(at, 64)
                for doc_id, ids in zip(piece["doc_id"].to_pylist(), tool.encode(piece["text"].to_pylist(), end_id)):
                    held.append(ids)
                    doc_ids.append(doc_id)
                    lengths.append(len(ids) // tool.dtype.itemsize)
                if sum(lengths) >= SEGMENT_IDS:
                    yield close()
        if held:
            yield close()

    arrow = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("part_start", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()),
                       *((x, pa.list_(pa.binary())) for x in ("levels", "goes_on", "ranks"))])
    (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENT).write.option("compression", "zstd").parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row for each stored document: doc_id, start, n_tokens and ids (little-endian, unsigned, 32 bits)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                seg = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = AddressableIds(seg["levels"], seg["goes_on"], seg["ranks"]).all()
                ends = np.cumsum(seg["doc_lengths"])
                starts = ends - seg["doc_lengths"]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([seg["part"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(seg["doc_ids"], pa.int64()),
                    "part_start": pa.array(seg["part_start"] + starts, pa.int64()),
                    "n_tokens": pa.array(seg["doc_lengths"], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    stored = spark.read.schema(SEGMENT).parquet(path)
    parts = running_base(stored.groupBy("part").agg(F.sum("n_ids").alias("n")), "n", ["part"])
    rows = stored.mapInArrow(documents, "part int, doc_id bigint, part_start bigint, n_tokens bigint, ids binary")
    # One short row for each task that wrote: broadcasting it keeps the ids out of a shuffle.
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"),
                                           "n_tokens", "ids")


def stored_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Stores the ids of all documents and returns place, length and checksum of each as read back."""
    path = work_path(spark, "token-ids")
    write_ids(read(spark, folder, "documents"), path, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
