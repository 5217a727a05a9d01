"""Language of each span of a text, and of the text as a whole.

Every word gets a score for each language: the log-probability of its letter sequences, among the
languages that use its script at all.  A Viterbi path with a penalty for each switch turns the words'
scores into spans of one language.  The text's language is the one of most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaloom.llm.words import Words, carry, split_words, text_pieces

# First code point of each range of one script; "" covers digits, signs and what has no script of its own.
SCRIPT_RANGES = {
    0x0000: "",
    0x0041: "Latin",
    0x0250: "",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0780: "",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "other Indic",
    0x0E00: "Thai",
    0x0E80: "",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "",
    0x3040: "Kana",
    0x3100: "",
    0x3400: "Han",
    0xA000: "",
    0xAC00: "Hangul",
    0xD7B0: "",
}
_STARTS = np.array(list(SCRIPT_RANGES), np.uint32)
_SCRIPTS = sorted(set(SCRIPT_RANGES.values()))  # "" comes first
_SCRIPT_OF = np.array([_SCRIPTS.index(s) for s in SCRIPT_RANGES.values()])

BUCKETS = 1 << 16
GRAM_SIZES = (2, 3, 4)
UNDETERMINED = "und"


class Model(NamedTuple):
    """Log-probability of each bucket of letter sequences, and whether each script is used, by language."""

    languages: list[str]
    log_p: np.ndarray  # buckets + 1 x languages; the last row is zero
    uses: np.ndarray  # scripts x languages


def word_letters(distinct: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter sequences and script of each distinct word.

    Returns the bucket of each sequence (BUCKETS where a word has no more), the place where each
    word's buckets begin, and each word's script, 0 if it has none.
    """
    text = " " + " ".join(pc.utf8_lower(distinct).to_pylist()) + " "
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    spaces = np.flatnonzero(points == 32)
    begin, end = spaces[:-1], spaces[1:]
    script = np.maximum.reduceat(_SCRIPT_OF[np.searchsorted(_STARTS, points, side="right") - 1], begin)
    grams = np.full((len(points) - 1, len(GRAM_SIZES)), BUCKETS, np.uint32)
    last = np.repeat(end, end - begin)  # the space that ends the word
    for k, size in enumerate(GRAM_SIZES):
        mixed = np.full(max(0, len(points) - size + 1), size, np.uint32)
        for i in range(size):
            mixed = (mixed ^ points[i : i + len(mixed)]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        fits = np.arange(len(mixed[: len(last)])) + size - 1 <= last[: len(mixed)]
        grams[: len(fits), k][fits] = mixed[: len(fits)][fits] % BUCKETS
    return grams.ravel(), begin * len(GRAM_SIZES), script


def learn(docs: DataFrame, lang: str = "lang", text: str = "text", id_col: str = "doc_id", sample_docs: int = 5_000) -> Model:
    """Count letter sequences by language in the rows of ``docs`` that have a language and a text.

    About ``sample_docs`` documents of each language are read, chosen by a hash of their ids; the
    model's size is fixed by the number of languages.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(id_col).alias("id")).dropna()
    sizes = dict(known.groupBy("lang").count().collect())  # one row per language
    if not sizes:
        return Model([], np.zeros((BUCKETS + 1, 0)), np.zeros((len(_SCRIPTS), 0), bool))
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, sample_docs / sizes[k]))), F.col("lang"))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in text_pieces(batches):
            words = split_words(batch.column(1))
            if not len(words.codes):
                continue
            grams, begin, script = word_letters(words.distinct)
            per_word = np.diff(begin, append=len(grams))
            of_text = np.repeat(np.array(batch.column(0).to_pylist(), object), np.diff(words.bounds))
            for name in set(batch.column(0).to_pylist()):
                uses = np.bincount(words.codes[of_text == name], minlength=len(words.distinct))
                found = np.bincount(grams, np.repeat(uses, per_word), BUCKETS + 1)
                found[BUCKETS] = 0
                found = np.concatenate((found, np.bincount(script, uses, len(_SCRIPTS))))
                total[name] = total.get(name, 0) + found.astype(np.int64)
        for name, found in total.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(found[used])], ["lang", "item", "n"])

    few = chosen.repartition(int(min(8, spark.sparkContext.defaultParallelism)))
    rows = few.mapInArrow(count, "lang string, item bigint, n bigint").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((BUCKETS + 1 + len(_SCRIPTS), len(languages)))
    counts[rows["item"], rows["lang"].map(languages.index)] = rows["n"]
    smooth = counts[:BUCKETS] + 0.5
    log_p = np.vstack((np.log(smooth / smooth.sum(axis=0)), np.zeros(len(languages))))
    scripts = counts[BUCKETS + 1 :]
    return Model(languages, log_p, scripts > 0.01 * scripts[1:].sum(axis=0))


def word_scores(distinct: pa.StringArray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Score of each distinct word for each language, 0 for the best; and whether the word has a letter.

    A language that doesn't use the word's script is out, unless none does.  A word without letters
    tells nothing.
    """
    letters = pc.match_substring_regex(distinct, r"\p{L}").to_numpy(zero_copy_only=False)
    grams, begin, script = word_letters(distinct)
    scores = np.column_stack([np.add.reduceat(column[grams], begin) for column in model.log_p.T]) / len(GRAM_SIZES)
    uses = model.uses[script]
    scores[~uses & uses.any(axis=1, keepdims=True)] -= 1e3
    scores -= scores.max(axis=1, keepdims=True)
    scores[~letters] = 0
    return scores.astype(np.float32), letters


def best_path(scores: np.ndarray, words: Words, penalty: float) -> np.ndarray:
    """Language of each word on its text's best path; each switch costs ``penalty``.

    All texts take their steps together, the longest first, so a step is one operation for all.
    """
    lengths = np.diff(words.bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, longest = words.bounds[:-1][order], lengths.max(initial=0)
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    came = np.empty((len(words.codes), scores.shape[1]), np.uint8)
    for step, lanes in enumerate(active):
        here, at = value[:lanes], starts[:lanes] + step
        best = here.argmax(axis=1)[:, None]
        switched = np.take_along_axis(here, best, 1) - np.float32(penalty)
        came[at] = np.where(here < switched, best, own)
        np.maximum(here, switched, out=here)
        here += scores[words.codes[at]]
    state = value.argmax(axis=1)
    labels = np.empty(len(words.codes), np.uint8)
    for step in range(longest - 1, -1, -1):
        at = starts[: active[step]] + step
        labels[at] = now = state[: len(at)]
        state[: len(at)] = came[at, now]
    return labels


def identify(
    docs: DataFrame, model: Model, text: str = "text", id_col: str = "doc_id", penalty: float = 12.0,
    keep: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Language of every text and of its spans.

    Returns one row per document: its id, ``lang_pred``, ``score`` (the share of the words with letters
    that are in that language), ``spans`` (first word, end, language; in order, covering all words) and
    ``row`` with the columns ``keep``, if there are any.
    A text that is null or has no letter gets ``und`` and score 0, as does any text if the model knows
    no language.  Equal shares go to the language that comes first by name.  Repeated rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size for each language
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNDETERMINED])
        known = len(model.languages)
        for batch in text_pieces(batches):
            words = split_words(batch.column(1))
            shares = np.zeros((batch.num_rows, known + 1))
            labels = np.full(len(words.codes), known, np.uint8)
            if known and len(words.codes):
                scores, letters = word_scores(words.distinct, model)
                labels = best_path(scores, words, penalty)
                counts = letters[words.codes]
                shares = np.column_stack([words.per_text(counts & (labels == k)) for k in range(known + 1)])
            best, total = shares.argmax(axis=1), shares.sum(axis=1)
            score = shares.max(axis=1) / np.maximum(total, 1)
            best[total == 0] = known
            first = np.zeros(len(labels) + 1, bool)
            first[1:-1] = labels[1:] != labels[:-1]
            first[words.bounds] = True
            begin = np.flatnonzero(first[:-1])
            text_start = np.repeat(words.bounds[:-1], np.diff(words.bounds))[begin]
            spans = pa.StructArray.from_arrays(
                [pa.array(begin - text_start), pa.array(np.append(begin[1:], len(labels))[: len(begin)] - text_start), names.take(pa.array(labels[begin]))],
                fields=list(span),
            )
            offsets = pa.array(np.searchsorted(begin, words.bounds).astype(np.int32))
            arrays = [batch.column(0), names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(offsets, spans)]
            if keep:
                arrays.append(pa.StructArray.from_arrays([batch[c] for c in carried], names=list(keep)))
            yield pa.RecordBatch.from_arrays(arrays, ["id", "lang_pred", "score", "spans", "row"][: len(arrays)])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>"
    rows, carried, row = carry(docs, id_col, text, keep)
    return rows.mapInArrow(run, schema + row).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
