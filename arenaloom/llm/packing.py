"""Pack documents into training sequences beside their lexical neighbours.

Document counts of all tokens are taken over the whole corpus.  By them, each document is named after the
tokens that tell most about it, and a sort by these names brings documents that share rare tokens together
from wherever they are.  The sorted documents are taken in shards of a bounded number of tokens.  Each shard
gets a BM25 inverted index over token ids.  A window starts with a seed document and is filled with the seed's best unused
neighbours; a document that doesn't fit is cut, and its rest is the seed of the next window.  So all
windows are full but the last of a partition, which is cut into sequences of a power of two tokens.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom.llm.tokens import encoder
from arenaloom.llm.words import text_pieces
from arenaloom.session import shared_dir

SHARD_TOKENS = 1 << 20
PARTITION_SHARDS = 4


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents."""

    docs: int
    tokens: int
    df: np.ndarray  # documents that have each token

    def idf(self) -> np.ndarray:
        return np.log((self.docs - self.df + 0.5) / (self.df + 0.5))


def token_uses(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and number of uses for each distinct token of each document, in this order."""
    docs, bits = len(bounds) - 1, int(ids.max(initial=0)).bit_length()
    kind = np.uint32 if docs << bits < 1 << 32 else np.int64  # short keys take a third of the time
    keys = np.repeat(np.arange(docs, dtype=kind) << kind(bits), np.diff(bounds)) | ids.astype(kind, copy=False)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    found = keys[first].astype(np.int64)
    return found >> bits, found & ((1 << bits) - 1), np.diff(first, append=len(keys))


def telling_tokens(ids: np.ndarray, bounds: np.ndarray, corpus: Corpus, count: int = 2) -> list[np.ndarray]:
    """The ``count`` tokens of each document that are frequent in it and rare elsewhere, the best first.

    A token that no other document has brings none together, so it comes after all others.
    """
    doc, token, uses = token_uses(ids, bounds)
    weight = np.where(corpus.df > 1, corpus.idf(), -np.inf)[token] * uses
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    found = []
    for _ in range(count):
        best = np.flatnonzero(weight == np.maximum.reduceat(weight, starts)[doc]) if len(doc) else doc
        best = best[np.flatnonzero(np.diff(doc[best], prepend=-1))]
        found.append(token[best])
        weight[best] = -np.inf
    return found


class NeighbourIndex:
    """Inverted index of a shard's documents, with the BM25 weight of each token in each document.

    A token in more than half of the corpus has a BM25 weight of zero at most and is left out.  Without
    ``corpus``, the shard's documents are all that there are.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, corpus: Corpus | None = None, k1: float = 1.2, b: float = 0.75):
        self.size = n = len(bounds) - 1
        lengths = np.diff(bounds)
        keys = np.sort(ids.astype(np.int64) * n + np.repeat(np.arange(n), lengths))
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        uses = np.diff(first, append=len(keys))
        term, doc = np.divmod(keys[first], n)
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        df = np.diff(starts, append=len(term))
        corpus = corpus or Corpus(n, len(ids), np.bincount(term[starts], df))
        idf = corpus.idf()[term[starts]]
        norm = k1 * (1 - b + b * lengths * corpus.docs / max(corpus.tokens, 1))
        rare = np.repeat(idf > 0, df)
        weights = (np.repeat(idf, df) * uses * (k1 + 1) / (uses + norm[doc]))[rare]
        self.doc, self.weight = doc[rare], weights
        df = df[idf > 0]
        begin = np.cumsum(df) - df
        # Where each document's tokens have their postings.
        self.begin, self.count = np.repeat(begin, df), np.repeat(df, df)
        self.by_doc = np.argsort(self.doc, kind="stable")
        self.own = np.searchsorted(self.doc[self.by_doc], np.arange(n + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the tokens of document ``seed``."""
        mine = self.by_doc[self.own[seed] : self.own[seed + 1]]
        begin, count = self.begin[mine], self.count[mine]
        ends = np.cumsum(count)
        at = np.repeat(begin - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(self.doc[at], self.weight[at], self.size)


def fill_windows(index: NeighbourIndex, lengths: np.ndarray, room: int, size: int) -> Iterator[tuple[int, int, int]]:
    """Pieces (document, start, length) in the order in which they fill windows of ``size`` tokens.

    ``room`` is what the open window has left.  Each document is used once, in full.
    """
    free = np.ones(len(lengths), bool)
    next_free = 0
    while True:
        while next_free < len(free) and not free[next_free]:
            next_free += 1
        if next_free == len(free):
            return
        seed, scores = next_free, None
        free[seed] = False
        doc, start = seed, 0
        while True:
            take = min(room, int(lengths[doc]) - start)
            yield doc, start, take
            start += take
            room -= take
            if room == 0:
                room = size
                if start == lengths[doc]:
                    break  # the next window gets a new seed
                seed, scores = doc, None
                continue
            if scores is None:
                scores = np.where(free, index.scores(seed), -1.0)
            doc, start = int(scores.argmax()), 0
            if scores[doc] < 0:
                return  # all are used
            free[doc], scores[doc] = False, -1.0


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Cut all documents into pieces and give each a place in a sequence of at most ``size`` tokens.

    A document's tokens are its text's ids by the tokenizer file ``tokenizer``, then ``end_id``; a null
    text has only that one.  Returns one row per piece: the id, ``start`` and ``length`` in its document,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian unsigned
    32-bit integers).  Every token is in exactly one piece.  Sequences have ``size`` tokens but for the
    last few of a partition, which have a power of two, so none needs padding.  Repeated rows and null
    ids are packed like any others; an empty table gives no rows.

    The ids are written to the shared folder and shuffled once.  A document's neighbours are sought in its
    shard, which has the documents that share its most telling tokens.
    """
    spark = docs.sparkSession
    path = f"{shared_dir(spark)}/arenaloom-packing-{uuid.uuid4().hex}"
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of each document, and at the end a row with what this partition adds to the corpus."""
        encode_texts = encoder(tokenizer)
        seen = np.zeros(2 + max(encode_texts.tokenizer.get_vocab_size(), end_id + 1), np.int64)
        none = None
        for batch in text_pieces(batches):
            ids, bounds = encode_texts.encode(batch.column(1), end_id)
            seen[:2] += batch.num_rows, len(ids)
            seen[2:] += np.bincount(token_uses(ids, bounds)[1], minlength=len(seen) - 2)
            data = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])
            none = pa.nulls(1, batch.column(0).type)
            yield pa.RecordBatch.from_arrays([batch.column(0), data, pa.nulls(batch.num_rows, pa.binary())], ["id", "ids", "seen"])
        if none is not None:
            yield pa.RecordBatch.from_arrays([none, pa.nulls(1, pa.binary()), pa.array([seen.tobytes()])], ["id", "ids", "seen"])

    encoded = docs.select(F.col(id_col).alias("id"), text).mapInArrow(encode, f"id {kind}, ids binary, seen binary")
    encoded.write.option("compression", "zstd").parquet(path)
    encoded = spark.read.schema(encoded.schema).parquet(path)
    parts = encoded.where("seen IS NOT NULL").select("seen").rdd
    total = parts.treeAggregate(np.zeros(1, np.int64), lambda all_, row: all_ + np.frombuffer(row.seen, np.int64), operator.add)
    corpus = spark.sparkContext.broadcast(Corpus(int(total[0]), int(total[1:2].sum()), total[2:]))  # as large as the vocabulary

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in text_pieces(batches, size=4 * SHARD_TOKENS):
            named = telling_tokens(*_joined(batch.column(1)), corpus.value)
            # Many documents can have the same names, so the last part of the key differs for all.
            keys = [*named, np.arange(row, row := row + batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(k.astype(np.int64)) for k in keys)], ["id", "ids", *order])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        used = 0  # of the open window
        tail: list[tuple] = []  # its pieces

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

        for shard in _shards(batches):
            kinds = dict(zip(names, [shard["id"].type, *[pa.int64()] * 5, pa.binary()], strict=True))
            ids, bounds = _joined(shard["ids"].combine_chunks())
            lengths, keys = np.diff(bounds), shard["id"].to_pylist()
            done: list[tuple] = []
            for doc, start, length in fill_windows(NeighbourIndex(ids, bounds, corpus.value), lengths, size - used, size):
                at = int(bounds[doc]) + start
                tail.append((keys[doc], start, length, int(lengths[doc]), sequence, used, ids[at : at + length].tobytes()))
                used += length
                if used == size:
                    done += tail
                    tail, used, sequence = [], 0, sequence + 1
            yield rows(done)
        if tail:
            yield rows(list(_powers_of_two(tail, used)))

    order = ["best", "second", "row"]
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    named = encoded.where("seen IS NULL").select("id", "ids").mapInArrow(name, f"id {kind}, ids binary, " + ", ".join(f"{c} bigint" for c in order))
    partitions = 1 + corpus.value.tokens // (PARTITION_SHARDS * SHARD_TOKENS)
    sorted_ = named.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select("id", "ids")
    schema = f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return sorted_.mapInArrow(fill, schema).withColumnRenamed("id", id_col)


def _joined(lists: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some documents as one array, and the bounds of each document's ids in it."""
    bounds = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1].astype(np.int64) // 4
    ids = np.frombuffer(lists.buffers()[2], np.uint32, bounds[-1] - bounds[0], 4 * bounds[0])
    return ids, bounds - bounds[0]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Neighbouring documents with SHARD_TOKENS ids or a little more; the last ones may have fewer."""
    held, size = [], 0
    for batch in text_pieces(batches, size=SHARD_TOKENS):
        held.append(batch)
        size += _joined(batch.column(1))[1][-1]
        if size >= SHARD_TOKENS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _powers_of_two(pieces: list[tuple], total: int) -> Iterator[tuple]:
    """An unfilled window's pieces, cut into sequences of a power of two tokens, the longest first."""
    sequence, room, used = pieces[0][4], 1 << total.bit_length() - 1, 0
    for key, start, length, doc_tokens, _, _, ids in pieces:
        while length:
            take = min(length, room - used)
            yield key, start, take, doc_tokens, sequence, used, ids[: 4 * take]
            start, length, ids, used = start + take, length - take, ids[4 * take :], used + take
            if used == room:
                total -= room
                sequence, room, used = sequence + 1, 1 << max(0, total.bit_length() - 1), 0
