"""License scans on made-up texts, against a search for every phrase at every word."""

import random
import re

import pytest

from arenaloom.llm.licenses import NOTICES, NoticeIndex, scan, words_of
from arenaloom.llm.queries import LICENSE_PHRASES, license_notices

SCHEMA = "doc_id bigint, text string, id string, labels string, n_words string"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(words, phrase):
    phrase = phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    parts = [*LICENSE_PHRASES, "CC BY-NC 4.0", "Apache License, Version 2.0.", "cc", "by", "the MIT", "license", "été ÉTÉ", "under\nthe", *(n.text for n in NOTICES)]
    mixed = [" ".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(200)]
    return [*mixed, None, "", "\x00 -", "cc by cc by nc by nc", mixed[0], "word " * 100_000 + "Under the MIT License"]


def test_every_place_is_found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in scan(docs, phrases=LICENSE_PHRASES).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = plain_words(text)
        starts = {p: places(words, p) for p in LICENSE_PHRASES}
        every = sorted(x for s in starts.values() for x in s)
        base = {LICENSE_PHRASES[p] for p, s in starts.items() if s}
        r = found[i]
        assert (r.n_words, r.n_phrases) == (len(words), len(every))
        assert (r.first_word, r.last_word) == ((every[0], every[-1]) if every else (None, None))
        assert r.phrase_labels == sorted(base)
        assert r.labels == sorted(base | {n.label for n in NOTICES if places(words, n.key)})
        assert (r.score == 1) if base else (0 <= r.score <= 1)


def test_notices_are_recognised():
    index = NoticeIndex(NOTICES, {})
    labels = lambda text: {NOTICES[n].label for n, *_ in index.find(words_of(text.encode()))}
    assert labels("# This work is licensed under the GNU General Public License, version 3.") == {"gpl-3"}
    assert labels("Licensed under CC BY 4.0.") == {"cc-by"}
    assert labels("The public license of a general is free of charge.") == set()


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, data_dir):
    rows = license_notices(spark, f"{data_dir}/sf0.01").collect()
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    assert len(rows) == len(text)
    assert {r.doc_id for r in rows if "gpl-3" in r.labels} == {i for i, t in text.items() if "GNU General Public License, version 3" in t}
    assert {r.doc_id for r in rows if r.base_labels == "mit"} >= {i for i, t in text.items() if "Released under the MIT License." in t and "CC BY" not in t and "Apache" not in t}
