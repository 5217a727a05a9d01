"""Find licence notices in texts by a positional index of their rarest words.

Every notice has a key phrase.  The index holds, for each phrase, its few words that are rarest in the
corpus, with their places in the phrase.  A text is looked up by its own words: each one in the index
proposes where a phrase may start, a start that all of a phrase's rare words propose is a candidate, and it
counts if the phrase stands there word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom.llm.words import text_bytes, text_pieces


class Notice(NamedTuple):
    """A licence's label, the words of a notice, and the phrase within it that no such notice lacks."""

    label: str
    text: str
    key: str


# Usual notices of common licences.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    Notice("mit", "released under the mit license", "the mit license"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license version", "gnu lesser general public license"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0"),
    Notice("cc-by", "licensed under cc by 4 0", "under cc by 4 0"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
]

# Lower case for A-Z; a space for every other ASCII character that is no letter or digit.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def word_counts(docs: DataFrame, words: Iterable[bytes], text: str = "text") -> dict[bytes, int]:
    """How many texts have each of some words; their number bounds what the driver gets."""
    wanted = frozenset(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in text_pieces(batches, column=0):
            for value in batch.column(0):
                for word in wanted.intersection(words_of(value.as_py())):
                    found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.select(text_bytes(text)).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


class NoticeIndex:
    """Finds the key phrases of notices by the ``rare`` rarest words of each.

    ``counts`` says how many texts have each word.  Every place of a key phrase has all of these words at their
    distances from its start, so none is missed.
    """

    def __init__(self, notices: list[Notice], counts: Mapping[bytes, int], rare: int = 4):
        self.notices = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.rarest = set()
        for number, (_, text, key) in enumerate(notices):
            words, phrase = words_of(text.encode()), words_of(key.encode())
            lead = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
            places = sorted(range(len(phrase)), key=lambda i: counts.get(phrase[i], 0))[:rare]
            self.notices.append((words, phrase, lead, len(places)))
            self.rarest.add(phrase[places[0]])
            for i in places:
                self.postings[phrase[i]].append((number, i))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Every place of a key phrase: number of the notice, first word, and share of the notice's words around it."""
        if self.rarest.isdisjoint(words):
            return []
        agree: dict[tuple[int, int], int] = defaultdict(int)
        for at, word in enumerate(words):
            for number, place in self.postings.get(word, ()):
                agree[number, at - place] += 1
        found = []
        for (number, start), votes in agree.items():
            notice, phrase, lead, needed = self.notices[number]
            if votes == needed and start >= 0 and words[start : start + len(phrase)] == phrase:
                begin = start - lead
                there = words[max(begin, 0) : begin + len(notice)]
                same = sum(a == b for a, b in zip(notice[max(-begin, 0) :], there, strict=False))
                found.append((number, start, same / len(notice)))
        return found


def scan(
    docs: DataFrame,
    notices: list[Notice] = NOTICES,
    phrases: Mapping[str, str] | None = None,
    text: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per text: the licences whose notices it has, and where given phrases stand in it.

    ``phrases`` maps phrases to labels; they are looked up like notices.  Returns the id, ``n_words``,
    ``n_phrases`` (all places of phrases), ``first_word`` and ``last_word`` (where the first and the last of
    these places start, else null), ``phrase_labels`` and ``labels`` (those of phrases, and of notices too;
    distinct and in order), and ``score``: the best share of a notice's words found in their places, which is 1
    for a phrase and 0 without any notice.

    A null text counts as empty.  Repeated rows are judged alike.  An empty table gives an empty result.
    """
    wanted = [Notice(label, phrase, phrase) for phrase, label in (phrases or {}).items()]
    everything = [*wanted, *notices]
    words = {w for notice in everything for w in words_of(notice.key.encode())}
    index = NoticeIndex(everything, word_counts(docs, words, text))

    def judge(text: bytes) -> tuple:
        words = words_of(text)
        found = index.find(words)
        places = [start for number, start, _ in found if number < len(wanted)]
        labels = [{everything[number].label for number, *_ in found if number < end} for end in (len(wanted), len(everything))]
        score = max((share for *_, share in found), default=0.0)
        return len(words), len(places), min(places, default=None), max(places, default=None), *map(sorted, labels), score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            rows = zip(*(judge(value.as_py()) for value in batch.column(1)), strict=True)
            arrays = [pa.array(values, kind) for values, kind in zip(rows, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    names = ["id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
    types = [docs.schema[id_col].dataType.simpleString(), *["bigint"] * 4, *["array<string>"] * 2, "double"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(names, types, strict=True))
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
