"""Token ids of a corpus in Huffman-coded files, read back block by block.

``write_ids`` stores, under one folder, the code (``codes``: id, length) and the coded ids
(``blocks``), both as Parquet, so that Spark's writers commit them and any store can hold them.
The code is a canonical Huffman code of all ids' counts with no code longer than ``MAX_BITS``.
A block holds whole documents in ascending order and can be decoded alone.  Bit offsets are kept for
every ``STEP`` ids of a document; a reader starts at all of them at once and decodes them in step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom.llm.tokens import encoder, id_lists
from arenaloom.llm.words import text_pieces

MAX_BITS = 20
STEP = 512
BLOCK_IDS = 1 << 20


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``limit`` bits (package-merge).

    An id that never occurs gets length 0.  At most ``2 ** limit`` ids may occur.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, single = np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate((weights, packages))
        rank = np.argsort(merged, kind="stable")
        single.append(rank < len(weights))
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(order) - 2
    for flags in reversed(single):
        coins = int(flags[:chosen].sum())
        lengths[order[:coins]] += 1
        chosen = 2 * (chosen - coins)
    return lengths


class Code(NamedTuple):
    """A canonical code: shorter codes first, ids ascending among codes of one length."""

    lengths: np.ndarray  # of each id
    codes: np.ndarray  # of each id
    table: np.ndarray  # id << 8 | length, for every value of the next MAX_BITS bits

    @staticmethod
    def of(lengths: np.ndarray) -> Code:
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        spans = np.uint64(1) << (MAX_BITS - lengths[order].astype(np.uint64))
        firsts = np.concatenate(([0], np.cumsum(spans)[:-1])).astype(np.uint64)[: len(order)]
        codes = np.zeros(len(lengths), np.uint64)
        codes[order] = firsts >> (MAX_BITS - lengths[order].astype(np.uint64))
        table = np.zeros(1 << MAX_BITS, np.uint64)
        filled = np.repeat(order.astype(np.uint64) << np.uint64(8) | lengths[order], spans.astype(np.int64))
        table[: len(filled)] = filled
        return Code(lengths.astype(np.uint64), codes, table)


def encode(ids: np.ndarray, bounds: np.ndarray, code: Code) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents' ids as 32-bit words; each document starts at a new word.

    Returns the words, the bounds of each document's words, and the bit offset of every id from the
    start of its document.
    """
    bits = code.lengths[ids]
    ends = np.cumsum(bits, dtype=np.int64)
    total = np.concatenate(([0], ends))
    sizes = (total[bounds[1:]] - total[bounds[:-1]] + 31) // 32
    word_bounds = np.concatenate(([0], np.cumsum(sizes)))
    offsets = total[:-1] - np.repeat(total[bounds[:-1]], np.diff(bounds))
    places = offsets + np.repeat(word_bounds[:-1] * 32, np.diff(bounds))
    # Ids that start in one word never overlap, so their sum is their union; what runs over is the next word's.
    word = places >> 5
    shifted = code.codes[ids] << (np.uint64(64) - bits - (places & 31).astype(np.uint64))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(word_bounds[-1] + 1, np.uint64)
    if len(first):
        sums = np.add.reduceat(shifted, first)
        out[word[first]] = sums >> np.uint64(32)
        out[word[first] + 1] |= sums & np.uint64(0xFFFFFFFF)
    return out[:-1].astype(">u4"), word_bounds, offsets


def decode(words: np.ndarray, starts: np.ndarray, counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Ids of several runs in ``words``: run ``i`` begins at bit ``starts[i]`` and has ``counts[i]`` ids."""
    pairs = np.append(words, [0, 0]).astype(np.uint64)
    pairs = pairs[:-1] << np.uint64(32) | pairs[1:]
    order = np.argsort(-counts, kind="stable")
    at, left = starts[order].astype(np.int64), counts[order]
    target = (np.cumsum(counts) - counts)[order]
    out = np.empty(counts.sum(), np.uint32)
    active = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), side="left")
    for step, lanes in enumerate(active):
        here = at[:lanes]
        entry = table[pairs[here >> 5] << (here & 31).astype(np.uint64) >> np.uint64(64 - MAX_BITS)]
        out[target[:lanes] + step] = entry >> np.uint64(8)
        here += (entry & np.uint64(255)).astype(np.int64)
    return out


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text", id_col: str = "doc_id") -> None:
    """Encode every text with the tokenizer file ``tokenizer``, then ``end_id``, and write the ids to ``path``.

    Documents are written in ascending order of ``id_col``, null ids first; rows with equal ids follow
    the order of their ids' bytes, so repeated rows give one file content.  A null text counts as empty.
    An empty table gives files without blocks.  The ids are kept uncoded in ``path``/``plain`` until
    their counts are known; that copy cuts the lineage, so a lost executor costs no second encoding.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer)
        for batch in text_pieces(batches, size=16 << 20):
            ids, bounds = encode_texts.encode(batch.column(1), end_id)
            yield pa.RecordBatch.from_arrays([batch.column(0), id_lists(ids, bounds)], ["id", "ids"])

    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    plain = docs.select(F.col(id_col).alias("id"), text).mapInArrow(tokenize, f"id {kind}, ids binary")
    plain.write.option("compression", "zstd").parquet(f"{path}/plain")
    plain = spark.read.parquet(f"{path}/plain")

    counts = plain.select("ids").mapInArrow(_count, "token int, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    rows = np.array(counts.collect(), np.int64).reshape(-1, 2)  # one row per id of the vocabulary at most
    lengths = code_lengths(np.bincount(rows[:, 0], rows[:, 1]).astype(np.int64))
    used = np.flatnonzero(lengths)
    table = pa.table({"token": used.astype(np.int32), "bits": lengths[used].astype(np.int32)})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/codes")

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    edges = plain.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)
    part = F.size(F.filter(F.lit(edges or [0.0]), lambda edge: edge < F.coalesce("id", F.lit(float("-inf")))))
    shared = spark.sparkContext.broadcast(lengths)  # a byte per id of the vocabulary

    def code_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code.of(shared.value)
        for batch in text_pieces(batches):
            ids, bounds = _flat(batch.column(1))
            words, word_bounds, offsets = encode(ids, bounds, code)
            marks = [offsets[a:b:STEP] for a, b in zip(bounds, bounds[1:], strict=False)]
            arrays = [batch.column(0), pa.array(np.diff(bounds)), pa.array(marks, pa.list_(pa.int64())), id_lists(words, word_bounds), batch.column(2)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "marks", "bits", "part"])

    coded = plain.select("id", "ids", part.alias("part")).mapInArrow(
        code_documents, f"id {kind}, n bigint, marks array<bigint>, bits binary, part int"
    )
    blocks = coded.repartitionById(parts, "part").sortWithinPartitions("part", "id", "bits")
    schema = f"part int, first bigint, ids array<{kind}>, n array<bigint>, marks array<array<bigint>>, sizes array<bigint>, bits binary"
    blocks.mapInArrow(_join_blocks, schema).write.parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_ids``: ``id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.aggregate("n", F.lit(0).cast("bigint"), lambda a, b: a + b)
    sizes = dict(blocks.groupBy("part").agg(F.sum(total)).collect())  # one row per file
    before, start = {}, 0
    for part in sorted(sizes):
        before[part], start = start, start + sizes[part]
    codes = np.array(spark.read.parquet(f"{path}/codes").collect(), np.int64).reshape(-1, 2)
    lengths = np.zeros(codes[:, 0].max(initial=0) + 1, np.uint8)
    lengths[codes[:, 0]] = codes[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Code.of(lengths).table
        for batch in batches:
            for i, row in enumerate(batch.select(["part", "first", "n", "marks", "sizes", "bits"]).to_pylist()):
                n = np.array(row["n"])
                words = np.frombuffer(row["bits"], ">u4")
                bits = np.concatenate(([0], np.cumsum(row["sizes"])[:-1])) * 32
                starts = np.concatenate([np.array(m) + b for m, b in zip(row["marks"], bits, strict=True)])
                counts = np.concatenate([np.minimum(STEP, k - np.arange(0, k, STEP)) for k in n])
                bounds = np.concatenate(([0], np.cumsum(n)))
                ids = decode(words, starts, counts, table)
                first = before[row["part"]] + row["first"] + bounds[:-1]
                yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, pa.array(first), id_lists(ids, bounds)], ["id", "start", "ids"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"id {kind}, start bigint, ids binary")


def _flat(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit integers of all values, and the bounds of each value's."""
    values = column.to_pylist()
    bounds = np.concatenate(([0], np.cumsum([len(v) // 4 for v in values], dtype=np.int64)))
    return np.frombuffer(b"".join(values), np.uint32), bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1, np.int64)
    for batch in text_pieces(batches, 0):
        found = np.bincount(_flat(batch.column(0))[0])
        total = np.pad(total, (0, max(0, len(found) - len(total))))
        total[: len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["token", "n"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted documents of one file joined to blocks of about BLOCK_IDS ids."""
    held: list[pa.RecordBatch] = []
    part, first, size = None, 0, 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        bits = rows["bits"].to_pylist()
        values = [part, first, rows["id"].to_pylist(), rows["n"].to_pylist(), rows["marks"].to_pylist(), [len(b) // 4 for b in bits], b"".join(bits)]
        kinds = [pa.int32(), pa.int64(), *(pa.list_(x) for x in (rows["id"].type, pa.int64(), pa.list_(pa.int64()), pa.int64())), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], ["part", "first", "ids", "n", "marks", "sizes", "bits"])

    for batch in batches:
        for i, (now, n) in enumerate(zip(batch["part"].to_pylist(), batch["n"].to_pylist(), strict=True)):
            if held and (now != part or size >= BLOCK_IDS):
                yield block()
                first, size, held = first + size, 0, []
            if now != part:
                part, first = now, 0
            held.append(batch.slice(i, 1))
            size += n
    if held:
        yield block()
