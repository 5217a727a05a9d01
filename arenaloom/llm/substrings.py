"""Remove passages that repeat those of earlier documents, found by recompression.

Rounds of recompression replace runs of equal symbols and pairs of neighbours by new symbols.  A new
symbol's name is a hash of what it stands for, so equal passages get equal symbols in every document,
wherever they are.  A symbol is settled by the words near it: whatever surrounds a window of words, the
symbols settled inside it are the same.  So a window can repeat only if its symbol is in two documents.
Neighbouring windows with one symbol form a passage.  Passages are compared first: one that an earlier
document has, too, is settled as a whole, and so is one whose symbol is in no other passage.  Only the
windows of the others are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaloom.llm.words import Words, carry, covered, hash_words, mix, split_words, text_pieces, window_names

ROUNDS = 3
PIECE = 16 << 20  # bytes of text that are compared at once
STEP = 1 << 18  # words that are recompressed at once, and the rest of their last text


def recompress(names: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The pairs that each round names, in order: their names, and the first and last word that settle each.

    ``names`` has the words' names, text after text with the given ``bounds``.  What a text's edge settles
    is left out, since the same words may go on in another text.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Runs of one word get one name.  Their length is settled by the words around them.
    starts = np.flatnonzero((np.diff(names, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
    length = np.diff(starts, append=len(names))
    first, last = starts - 1, starts + length
    names = np.where(length > 1, mix(names[starts], length.astype(np.uint64)), names[starts])
    inner = (first >= bounds[text[starts]]) & (last < bounds[text[starts] + 1])
    text = text[starts]
    for number in range(rounds):
        # A left symbol joins the right symbol after it, so no two pairs overlap.
        right = (mix(names, np.full(len(names), number, np.uint64)) >> np.uint64(63)).astype(bool)
        left = np.flatnonzero(~right[:-1] & right[1:] & (text[1:] == text[:-1]))
        pair = mix(names[left], names[left + 1])
        settled = inner[left] & inner[left + 1]
        yield pair[settled], first[left[settled]], last[left[settled] + 1]
        # Any other symbol stays alone because of the neighbour on the side where it could join.
        beside = np.arange(len(names)) + np.where(right, -1, 1)
        there = (beside >= 0) & (beside < len(names))
        beside[~there] = 0
        there &= text[beside] == text
        low, high = np.minimum(first, first[beside]), np.maximum(last, last[beside])
        inside = inner & there & inner[beside]
        low[left], high[left], inside[left] = first[left], last[left + 1], settled
        names = names.copy()
        names[left] = pair
        keep = np.ones(len(names), bool)
        keep[left + 1] = False
        names, text, first, last, inner = names[keep], text[keep], low[keep], high[keep], inside[keep]


def window_symbols(names: np.ndarray, words: Words, size: int) -> np.ndarray:
    """For each run of ``size`` words of one text, the first symbol settled inside it by the last round
    that settled any there; 0 if there is none."""
    out = np.zeros(len(names), np.uint64)
    starts = np.flatnonzero(words.window_starts(size))
    # A few texts at a time: the arrays of the rounds take many times the memory of the words.
    cuts = np.unique(np.append(np.searchsorted(words.bounds, np.arange(0, len(names), STEP)), len(words.bounds) - 1))
    for low, high in zip(cuts, cuts[1:], strict=False):
        begin, end = words.bounds[low], words.bounds[high]
        here = starts[slice(*np.searchsorted(starts, (begin, end)))] - begin
        if len(here):
            for pair, first, last in recompress(names[begin:end], words.bounds[low : high + 1] - begin):
                place = np.searchsorted(first, here)
                found = place < len(pair)
                place = place[found]
                inside = last[place] < here[found] + size
                out[begin + here[found][inside]] = pair[place[inside]]
    return out


def remove_repeats(
    docs: DataFrame, size: int = 13, text: str = "text", id_col: str = "doc_id", keep: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """Every document without the words that lie in a run of ``size`` words which a document with a
    smaller id has, too.

    Returns the id, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space, and
    ``row`` with the columns ``keep``, if there are any.  All runs are judged on the input.  A null text has
    no words.  A row with a null id is compared with none and stays whole.  Rows with equal ids never
    count as repeats of each other.  An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows, carried, row = carry(docs, id_col, text, keep)
    placed = rows.repartition("id")

    # A task settles what it can see itself, and asks about each name once, so a passage that is in
    # very many documents gives one question from each task.
    passages = rows.select("id", "text").mapInArrow(lambda b: _passages(b, size), f"id {kind}, key bigint, passage bigint")
    settled = placed.join(_compare_passages(passages), "id", "left")
    # Both passes below take all columns, so that they share one shuffle of the texts and one of the lists.
    windows = settled.mapInArrow(lambda b: _windows(b, size), f"id {kind}, name bigint, known boolean")
    found = settled.join(_compare_windows(windows), "id", "left")
    schema = f"id {kind}, n_words bigint, n_removed bigint, kept string{row}"
    result = found.mapInArrow(lambda b: _cut(b, size, carried, list(keep)), schema)
    return result.withColumnRenamed("id", id_col)


def _compare_passages(rows: DataFrame) -> DataFrame:
    """For each document, the passages that an earlier one has (``gone``) and those whose windows must be
    compared (``open``), because other passages share their symbol.

    Each list is no longer than its document has words.
    """
    # What is known to be gone has no key; it is dealt by document, so a frequent passage fills no task.
    known = F.col("key").isNull()
    dealt = rows.select("id", "passage", known.alias("known"), F.coalesce("key", F.xxhash64("id")).alias("key"))
    dealt = dealt.repartition("key")  # one shuffle for both windows below
    asked, same = F.when(~F.col("known"), F.col("id")), Window.partitionBy("key")
    ends = dealt.withColumn("first", F.min(asked).over(Window.partitionBy("key", "passage"))).withColumns(
        {"low": F.min(asked).over(same), "high": F.max(asked).over(same), "one": F.min("passage").over(same), "other": F.max("passage").over(same)}
    )
    gone = F.col("known") | (F.col("id") > F.col("first"))
    shared = F.col("passage").isNull() | ((F.col("low") < F.col("high")) & (F.col("one") < F.col("other")))
    judged = ends.select("id", F.coalesce("passage", "key").alias("passage"), gone.alias("gone"), shared.alias("shared"))
    return judged.where("gone or shared").groupBy("id").agg(
        F.collect_set(F.when(F.col("gone"), F.col("passage"))).alias("gone"),
        F.collect_set(F.when(~F.col("gone"), F.col("passage"))).alias("open"),
    )


def _compare_windows(rows: DataFrame) -> DataFrame:
    """For each document, the names of its windows that an earlier one has."""
    # The key is a name that is asked about; only the others travel beside it.
    key = F.when(F.col("known"), F.xxhash64("id")).otherwise(F.col("name"))
    dealt = rows.withColumns({"key": key, "name": F.when(F.col("known"), F.col("name"))})
    low = F.min(F.when(~F.col("known"), F.col("id"))).over(Window.partitionBy("key"))
    return dealt.withColumn("low", low).where("known or id > low").groupBy("id").agg(F.collect_set(F.coalesce("name", "key")).alias("names"))


def _listed(values: np.ndarray, words: Words, lists: pa.ListArray) -> np.ndarray:
    """Whether each word's value is in the list of its text."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    texts = np.arange(len(sizes), dtype=np.uint64)
    listed = np.sort(mix(lists.flatten().to_numpy().view(np.uint64), np.repeat(texts, sizes)))
    if not len(listed):
        return np.zeros(len(values), bool)
    keys = mix(values, np.repeat(texts, np.diff(words.bounds)))
    return listed[np.minimum(np.searchsorted(listed, keys), len(listed) - 1)] == keys


def _window_names(words: Words, names: np.ndarray, size: int) -> np.ndarray:
    """The name of the window that starts at each word, whether or not it ends in the same text."""
    return np.append(window_names(names, size), np.zeros(min(size - 1, len(names)), np.uint64))


def _in_passages(words: Words, names: np.ndarray, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbol and passage of the window that starts at each word; 0 where no symbol is settled inside it."""
    symbols = window_symbols(names, words, size)
    new = np.diff(symbols, prepend=0) != 0
    new[:1] = True
    starts = np.flatnonzero(new)
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    starts = np.flatnonzero(place % size == 0)  # so the first and the last window hold all of its words
    length = np.diff(starts, append=len(symbols))
    passages = np.repeat(mix(windows[starts], windows[starts + length - 1], length.astype(np.uint64)), length)
    return symbols, np.where(symbols != 0, passages, np.uint64(0))


def _places(ids: pa.Array, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen words of texts with an id, the text of each and the rank of its id."""
    places = np.flatnonzero(chosen & np.repeat(ids.is_valid().to_numpy(zero_copy_only=False), np.diff(words.bounds)))
    text = np.repeat(np.arange(len(ids)), np.diff(words.bounds))[places]
    return places, text, pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)[text]


def _changes(*sorted_values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it in any of the arrays."""
    new = np.ones(len(sorted_values[0]), bool)
    new[1:] = np.logical_or.reduce([v[1:] != v[:-1] for v in sorted_values])
    return new


def _passages(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, key, passage) for the passages of each document.

    Of equal passages the one with the smallest id asks, and the others, known to be gone, have no key.
    The key is the passage's symbol.  If that has over two passages here, two ask for it, which shows that it
    is shared, and the others ask for themselves: the passage is the key, and null stands in its place.
    """
    for batch in text_pieces(batches, size=PIECE):
        ids, words = batch["id"], split_words(batch["text"])
        names = hash_words(words.distinct)[words.codes]
        symbols, passages = _in_passages(words, names, _window_names(words, names, size), size)
        places, text, rank = _places(ids, words, (passages != 0) & (np.diff(passages, prepend=0) != 0))
        symbol, passage = symbols[places], passages[places]
        order = np.lexsort((rank, passage, symbol))
        order = order[_changes(symbol[order], passage[order], rank[order])]
        first = _changes(symbol[order], passage[order])
        gone, asks = order[~first], order[first]
        asks = asks[np.lexsort((rank[asks], symbol[asks]))]
        begins = _changes(symbol[asks])
        ends = begins | np.append(begins[1:], True)[: len(begins)]
        rows = np.concatenate((gone, asks))
        key = np.concatenate((passage[gone], np.where(ends, symbol[asks], passage[asks])))
        no_key = np.arange(len(rows)) < len(gone)
        no_passage = np.concatenate((np.zeros(len(gone), bool), ~ends))
        order = np.argsort(text[rows], kind="stable")  # equal ids side by side take less room
        columns = [
            ids.take(pa.array(text[rows][order])),
            pa.array(key[order].view(np.int64), mask=no_key[order]),
            pa.array(passage[rows][order].view(np.int64), mask=no_passage[order]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "key", "passage"])


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, name, known) for the windows of open passages and those without a symbol.

    Of equal names the one with the smallest id is asked about (``known`` is false), and the others are known
    to have an earlier document.
    """
    for batch in text_pieces(batches, size=PIECE):
        ids, words = batch["id"], split_words(batch["text"])
        names = hash_words(words.distinct)[words.codes]
        windows = _window_names(words, names, size)
        _, passages = _in_passages(words, names, windows, size)
        chosen = words.window_starts(size) & ((passages == 0) | _listed(passages, words, batch["open"]))
        places, text, rank = _places(ids, words, chosen)
        name = windows[places]
        order = np.lexsort((rank, name))
        order = order[_changes(name[order], rank[order])]
        known = ~_changes(name[order])
        by_text = np.argsort(text[order], kind="stable")
        order, known = order[by_text], known[by_text]
        columns = [ids.take(pa.array(text[order])), pa.array(name[order].view(np.int64)), pa.array(known)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "name", "known"])


def _cut(batches: Iterator[pa.RecordBatch], size: int, carried: list[str], keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches):
        words = split_words(batch["text"])
        names = hash_words(words.distinct)[words.codes]
        windows = _window_names(words, names, size)
        _, passages = _in_passages(words, names, windows, size)
        repeated = _listed(windows, words, batch["names"]) | _listed(passages, words, batch["gone"])
        gone = covered(words.window_starts(size) & repeated, size)
        ends = np.concatenate(([0], np.cumsum(~gone)))[words.bounds]
        kept = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.distinct.take(pa.array(words.codes[~gone])))
        counts = [pa.array(np.diff(words.bounds)), pa.array(words.per_text(gone))]
        columns, names = [batch["id"], *counts, pc.binary_join(kept, " ")], ["id", "n_words", "n_removed", "kept"]
        if keep:
            columns.append(pa.StructArray.from_arrays([batch[c] for c in carried], names=keep))
            names.append("row")
        yield pa.RecordBatch.from_arrays(columns, names)
