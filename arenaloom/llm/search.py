"""Exact BM25 search for the best documents of many queries.

The corpus is indexed in shards of some thousand documents.  A shard's index has, for each term, the
documents that contain it, in blocks of neighbouring documents with the highest weight in each.  A query
adds up those block maxima first.  Only blocks that could beat the query's k-th best document so far are
scored, the most promising first.  All shards weigh terms by the document counts of the whole corpus, so
the best of all shards' results are the exact result.

Shards are searched in groups, each about ``GROWTH`` times as large as all before it.  A query takes its k-th best
score so far along to the next group, where few documents beat it: about k * GROWTH in a group, however many
shards it has.  So the results to sort grow with the queries, not with queries times shards.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaloom.llm.words import hash_words, split_words, text_pieces
from arenaloom.session import shared_dir

BLOCK = 32  # documents
SHARD_BYTES = 16 << 20  # of text
# Terms of the queries that are sent to all shards at once; further queries follow in another round.
ROUND_TERMS = 4_000_000
GROWTH = 8
K1, B = 1.2, 0.75


def term_counts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term, text and number of uses for every term of every text, sorted so; and the texts' lengths."""
    words = split_words(texts)
    names = hash_words(words.distinct)
    order = np.argsort(names)
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(len(names))
    lengths = np.diff(words.bounds)
    keys = np.sort(rank[words.codes] * len(lengths) + np.repeat(np.arange(len(lengths)), lengths))
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    term, text = np.divmod(keys[first], max(1, len(lengths)))
    return names[order][term], text, np.diff(first, append=len(keys)), lengths


def _alike_first(texts: pa.StringArray) -> np.ndarray:
    """An order that puts texts side by side which share their most used word, the short ones first."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    text = np.repeat(np.arange(len(lengths)), lengths)
    pairs, uses = np.unique(text * len(words.distinct) + words.codes, return_counts=True)
    owner, word = np.divmod(pairs, max(1, len(words.distinct)))
    best = np.lexsort((word, -uses, owner))
    most = np.full(len(lengths), -1)
    most[lengths > 0] = word[best][np.flatnonzero(np.diff(owner[best], prepend=-1))]
    return np.lexsort((lengths, most))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, size=SHARD_BYTES):
        batch = batch.take(pa.array(_alike_first(batch["text"])))
        term, doc, uses, lengths = term_counts(batch["text"])
        first = np.flatnonzero(np.diff(term, prepend=np.uint64(0)) != 0) if len(term) else np.empty(0, np.int64)
        if len(term) and term[0] == 0:
            first = np.append(0, first)
        columns = [batch["id"], term[first].view(np.int64), np.diff(first, append=len(term)), doc.astype(np.int32), uses.astype(np.int32), lengths]
        arrays = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c if isinstance(c, pa.Array) else pa.array(c)) for c in columns]
        yield pa.RecordBatch.from_arrays(arrays, ["ids", "term", "df", "doc", "uses", "length"])


class Shard:
    """One shard's index, ready for queries over a corpus whose documents have ``mean`` words."""

    def __init__(self, term: np.ndarray, df: np.ndarray, doc: np.ndarray, uses: np.ndarray, length: np.ndarray, mean: float):
        self.term, self.doc, self.size = term, doc, len(length)
        self.weight = uses * (K1 + 1) / (uses + K1 * (1 - B + B * length[doc] / mean))
        ends = np.cumsum(df)
        # Blocks: where a term's documents go on to another block.
        owner = np.repeat(np.arange(len(term)), df)
        self.block_first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(doc // BLOCK, prepend=-1) != 0))
        self.block_size = np.diff(self.block_first, append=len(doc))
        self.block = doc[self.block_first] // BLOCK
        self.block_max = np.maximum.reduceat(self.weight, self.block_first) if len(doc) else self.weight
        self.begin = np.searchsorted(self.block_first, ends - df)
        self.count = np.searchsorted(self.block_first, ends) - self.begin

    def best(self, terms: np.ndarray, idf: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the ``k`` highest scores over 0, and others with the same score as the last.

        Those that score less than ``least``, the score to beat from other shards, may be left out.
        """
        place = np.minimum(np.searchsorted(self.term, terms), max(0, len(self.term) - 1))
        here = self.term[place] == terms if len(self.term) else np.zeros(len(terms), bool)
        place, idf = place[here], idf[here]
        at, factor = _ranges(self.begin[place], self.count[place], idf)
        bound = np.bincount(self.block[at], factor * self.block_max[at], -(-self.size // BLOCK))
        # Rounding may put a bound or a score just under one that it equals.
        floor = least * (1 - 1e-9) - 1e-9
        todo = np.argsort(-bound)[: np.count_nonzero(bound)]
        todo = todo[bound[todo] >= floor]
        if not len(todo):
            return todo, np.empty(0)
        scores = np.zeros(self.size)
        # With a score to beat, what is left is scored at once: it would hardly rise.
        step = len(todo) if least > 0 else max(1, -(-k // BLOCK))
        while len(todo):
            now, todo = todo[:step], todo[step:]
            chosen = np.zeros(len(bound), bool)
            chosen[now] = True
            mine = chosen[self.block[at]]
            posting, weight = _ranges(self.block_first[at[mine]], self.block_size[at[mine]], factor[mine])
            scores += np.bincount(self.doc[posting], weight * self.weight[posting], self.size)
            if self.size > k:
                floor = max(floor, np.partition(scores, -k)[-k] * (1 - 1e-9))
            todo = todo[bound[todo] >= floor]
            step *= 4
        found = np.flatnonzero((scores >= floor) & (scores > 0))
        return found, scores[found]


def _ranges(begin: np.ndarray, count: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of several ranges, one after the other, each with its range's value."""
    ends = np.cumsum(count)
    return np.repeat(begin - ends + count, count) + np.arange(ends[-1] if len(ends) else 0), np.repeat(value, count)


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each query, a whole text whose terms count once.

    Returns ``query_id``, ``rank`` from 1, the document's id and ``score``.  Equal scores are ranked by id,
    null ids first.  Documents without a common term don't count, so a query may have fewer results; an
    empty query or corpus has none.  Repeated rows are found each for itself.
    """
    spark = docs.sparkSession
    path = f"{shared_dir(spark)}/arenaloom-index-{uuid.uuid4().hex}"
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    lists = f"ids array<{kind}>, term array<bigint>, df array<bigint>, doc array<int>, uses array<int>, length array<bigint>"
    # A row group is held in memory whole, when written and when read: so one for each shard.
    one = {"compression": "zstd", "parquet.block.row.count.limit": 1}
    rows.mapInArrow(_index, lists).write.options(**one).parquet(path)
    # One shard in GROWTH is of group 1 or higher, one in GROWTH of these of group 2 or higher, and so on.
    drawn = F.pmod(F.xxhash64("ids", "length"), F.lit(1 << 40)) + 1
    index = spark.read.parquet(path).withColumn("group", F.floor((math.log(1 << 40) - F.log(drawn)) / math.log(GROWTH)))
    groups = sorted((g for (g,) in index.select("group").distinct().collect()), reverse=True) or [0]

    total = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("length", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    n, mean = total[0] or 0, (total[1] or 0) / max(1, total[0] or 0) or 1.0
    terms = index.select(F.explode(F.arrays_zip("term", "df")).alias("t")).groupBy("t.term").agg(F.sum("t.df").alias("df"))

    asked = queries.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(_query_terms, f"id {kind}, term bigint")
    idf = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = asked.join(terms, "term").select("id", "term", idf.alias("idf")).checkpoint()
    rounds = max(1, -(-weighted.count() // ROUND_TERMS))

    found: list[DataFrame] = []
    for number in range(rounds):
        part = weighted.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).orderBy("id").toArrow()
        owners = part["id"].combine_chunks().dictionary_encode("encode")
        owners = owners.combine_chunks() if isinstance(owners, pa.ChunkedArray) else owners
        bounds = np.append(np.flatnonzero(np.diff(owners.indices.to_numpy(), prepend=-1)), len(part))
        sent = spark.sparkContext.broadcast((owners.dictionary, bounds, part["term"].to_numpy().view(np.uint64), part["idf"].to_numpy()))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, least=None) -> Iterator[pa.RecordBatch]:
            owners, bounds, terms, idf = sent.value
            # The best documents of each query so far, as (score, whether it has an id, id) in order of rank.
            best: list[list[tuple]] = [[] for _ in range(len(bounds) - 1)]
            for batch in batches:
                for i in range(batch.num_rows):
                    ids, term, *rest = (batch[c][i].values for c in ("ids", "term", "df", "doc", "uses", "length"))
                    shard = Shard(term.to_numpy().view(np.uint64), *(x.to_numpy() for x in rest), mean)
                    for query, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                        known = best[query]
                        beaten = -known[-1][0] if len(known) == k else 0.0
                        doc, score = shard.best(terms[a:b], idf[a:b], k, max(beaten, least.value[query]))
                        if len(doc):
                            new = zip((-score.round(9)).tolist(), ids.take(pa.array(doc)).to_pylist(), strict=True)
                            best[query] = sorted([*known, *((s, x is not None, x if x is not None else 0) for s, x in new)])[:k]
            rows = [(query, x if there else None, -s) for query, known in enumerate(best) for s, there, x in known]
            if rows:
                query, doc, score = zip(*rows, strict=True)
                arrays = [pa.array(query), owners.take(pa.array(query)), pa.array(doc, owners.type), pa.array(score)]
                yield pa.RecordBatch.from_arrays(arrays, ["query", "query_id", "id", "score"])

        least, mine = np.zeros(max(0, len(bounds) - 1)), []
        for group in groups:
            shards = index.where(F.col("group") == group).drop("group")
            search = partial(run, least=spark.sparkContext.broadcast(least))
            mine.append(shards.mapInArrow(search, f"query bigint, query_id {kind}, id {kind}, score double").checkpoint())
            if group != groups[-1]:
                scores = F.sort_array(F.collect_list("score"), asc=False)
                known = reduce(DataFrame.union, mine).groupBy("query").agg(F.get(scores, F.lit(k - 1)).alias("least")).where("least > 0").toArrow()
                least = least.copy()
                least[known["query"].to_numpy()] = known["least"].to_numpy()
        found += mine
    score = F.round("score", 9)  # sums differ in their last digits between shards
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("score", score).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches):
        term, text, _, _ = term_counts(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(text)), pa.array(term.view(np.int64))], ["id", "term"])
