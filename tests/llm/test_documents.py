"""Corpus operators on small made-up documents, against brute force and exact round trips."""

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from arenaloom.llm import huffman, language, mixing, packing, quality, search, sharding, simhash, substrings
from arenaloom.llm.tokens import TextEncoder, tokenizer_file
from arenaloom.llm.words import hash_words, split_words
from arenaloom.session import shared_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, fingerprint string, size int, row int, id string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """Random words with copied passages, and odd texts: null, empty, blank, repeated and very long ones."""
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{x}" for x in rng.zipf(1.4, 40) % 500) for _ in range(12)]
    texts = [" ".join(base[i] for i in rng.integers(0, 12, rng.integers(1, 4))) for _ in range(60)]
    return [*texts, None, "", " \n\t ", "one", texts[0], texts[0], "a  b\n\n c  d 's x.\n", "long " * 30_000, "same " * 40]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    found = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "x", 1, 2, "y") for i, t in enumerate(texts)]
    return [*found, found[3], (None, texts[1], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_encoding_whole_texts(name):
    texts = [*made_up_texts(), "a \nb", "x  y", " lead", "end ", "don't. \x01 \x01", "<|endoftext|> z", "É é ́x", "É. “İ.” —\n\u2003a"]
    encoder = TextEncoder(tokenizer_file(name), limit=50)
    whole = Tokenizer.from_file(tokenizer_file(name))
    for _ in range(2):  # the second time from what is kept
        ids, bounds = encoder.encode(pa.array(texts), 7)
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 7]


def test_words_beside_long_gaps_and_breaks_are_encoded_once():
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    inner, sent = encoder.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return inner.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(["one", "two", "six"], 40) + rng.choice([" ", "  ", "\n", ". ", ",\n"], 40)) for _ in range(200)]
    encoder.encode(pa.array(texts), 7)
    assert sum(map(len, sent)) < 1000 < sum(map(len, texts))


def test_code_is_limited_and_complete():
    counts = np.array([0, *(2**i for i in range(40))])
    lengths = huffman.code_lengths(counts, 12)
    assert lengths[0] == 0 and lengths[1:].max() <= 12
    assert sum(2.0 ** -float(x) for x in lengths[1:]) == 1
    assert huffman.code_lengths(np.array([0, 5])).tolist() == [0, 1]


def test_id_files_give_back_all_ids_in_order(spark, docs, rows, none, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    huffman.write_ids(docs, str(tmp_path / "ids"), path, end_id=2)
    found = sorted(huffman.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(path)
    want = Counter((r[0], tuple([*whole.encode(r[1] or "", add_special_tokens=False).ids, 2])) for r in rows)
    assert Counter((r.id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == want
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found[:-1])]).tolist()
    order = [-1 if r.id is None else r.id for r in found]
    assert order == sorted(order)
    huffman.write_ids(none, str(tmp_path / "none"), path, end_id=2)
    assert huffman.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_token_once(docs, rows, none):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack(docs, path, end_id=1, size=64).collect()
    whole = Tokenizer.from_file(path)
    tokens = Counter()
    for r in rows:
        tokens.update((r[0], i, t) for i, t in enumerate([*whole.encode(r[1] or "", add_special_tokens=False).ids, 1]))
    found = Counter((p.doc_id, p.start + i, t) for p in pieces for i, t in enumerate(np.frombuffer(p.ids, "<u4").tolist()))
    assert found == tokens
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack(none, path, end_id=1).count() == 0


@pytest.mark.parametrize("largest", [0, 7, 50_000, 2**32 - 1])
def test_token_uses_are_counted_for_ids_of_any_size(largest):
    ids = np.array([largest, 0, largest, 3 % (largest + 1), 0], np.uint32)
    bounds = np.array([0, 3, 3, 5])
    want = [(doc, *use) for doc in range(3) for use in sorted(Counter(ids[bounds[doc] : bounds[doc + 1]].tolist()).items())]
    assert list(zip(*(x.tolist() for x in packing.token_uses(ids, bounds)), strict=True)) == want


def test_packing_joins_likes_from_all_partitions(spark):
    rng = np.random.default_rng(3)  # made-up topics: the first half of the documents has one of each, the second the other
    topics = [["".join(rng.choice(list("bcdfgklmnprst"), 6)) for _ in range(12)] for _ in range(40)]
    texts = [" ".join(rng.permutation(words)) for words in topics + topics]
    halves = [spark.createDataFrame(list(enumerate(texts))[i : i + 40], "doc_id bigint, text string").coalesce(1) for i in (0, 40)]
    pieces = packing.pack(halves[0].union(halves[1]), tokenizer_file("byte_bpe_50k.json"), end_id=1, size=256).collect()
    places = {}
    for p in pieces:
        places.setdefault(p.doc_id % 40, {}).setdefault(p.doc_id, set()).add(p.sequence_id)
    together = [bool(set.intersection(*both.values())) for both in places.values()]
    assert len(together) == 40 and sum(together) >= 30


def test_documents_are_named_after_shared_rare_tokens():
    ids, bounds = np.array([1, 5, 8, 1, 6, 6, 1, 5, 9, 1], np.uint32), np.array([0, 3, 6, 9, 10])
    corpus = packing.Corpus(4, 10, np.array([0, 4, 0, 0, 0, 2, 1, 0, 1, 1]))
    best, _ = packing.telling_tokens(ids, bounds, corpus)
    assert best.tolist() == [5, 1, 5, 1]


def test_neighbours_share_rare_tokens():
    ids = np.array([1, 2, 3, 1, 4, 5, 1, 2, 3, 1, 6, 7], np.uint32)
    index = packing.NeighbourIndex(ids, np.array([0, 3, 6, 9, 12]))
    scores = index.scores(1)
    assert scores[1] == scores.max() and scores[0] == 0


def test_repeats_are_removed_as_by_brute_force(docs, rows, none):
    first = {}
    texts = [(r[0], words_of(r[1])) for r in rows]
    for i, words in texts:
        for k in range(len(words) - 12 if i is not None else 0):
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, i), i)
    want = Counter()
    for i, words in texts:
        gone = set()
        for k in range(len(words) - 12 if i is not None else 0):
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        want[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = substrings.remove_repeats(docs, size=13).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == want
    assert substrings.remove_repeats(none).count() == 0


@pytest.mark.parametrize("vocabulary", [1, 2, 5, 300])
def test_equal_windows_have_equal_symbols(vocabulary):
    rng = np.random.default_rng(vocabulary)
    base = [" ".join(f"w{x}" for x in rng.integers(0, vocabulary, 50)) for _ in range(8)]
    words = split_words(pa.array([" ".join(rng.permutation(base)[: rng.integers(1, 5)]) for _ in range(80)]))
    symbols = substrings.window_symbols(hash_words(words.distinct)[words.codes], words, 13)
    seen = {}
    for i in np.flatnonzero(words.window_starts(13)):
        assert seen.setdefault(words.codes[i : i + 13].tobytes(), symbols[i]) == symbols[i]


def test_shards_are_balanced_and_gapless(docs, rows, none):
    found = sharding.assign_shards(docs, shards=3).collect()
    assert len(found) == len(rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(none, shards=3).count() == 0
    items = np.random.default_rng(0).random((3000, 3))
    sizes = np.bincount(sharding.place(items, 4), items[:, 0])
    assert sizes.max() < 1.01 * sizes.min()


def test_targets_share_the_excess():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 500, "c": 0})
    assert targets["a"] == 20 and targets["c"] == 0
    assert math.isclose(sum(targets.values()), 1.5 * 1510)
    assert all(t <= 2 * s for t, s in zip((targets[k] for k in ("a", "b", None)), (10, 1000, 500), strict=True))


def test_mix_meets_its_targets(docs, rows, none):
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    taken, target = Counter(), {}
    for r in found:
        words = r.copies * r.size + r.extra_words
        assert 0 <= words <= 2 * r.size
        taken[r.source] += words
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sorted(map(str, mixing.mix(docs.repartition(5)).collect())) == sorted(map(str, found))
    assert mixing.mix(none).count() == 0


def test_equal_texts_share_a_shard_that_can_hold_them(spark):
    texts = [*["few copies " * 9] * 5, *["many copies " * 9] * 200, *(f"text {i} " * (i % 17) for i in range(300))]
    found = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), shards=6).collect()
    shards = {}
    for r in found:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert {text.split()[0] for text, where in shards.items() if len(where) > 1} == {"many"}  # over a third of all bytes
    loads = np.bincount([r.shard for r in found], [r.size for r in found])
    assert loads.max() < 1.05 * loads.min()


# Columns named like those that the stages use themselves.
CLASHING = ["key", "copies", "copy", "left", "row", "kept", "id", "content", "size", "lang_pred", "fingerprint", "component_id", "words"]


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda s: s[0])
def test_stages_keep_every_column(spark, rows, stage):
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    docs = spark.createDataFrame([(*r[:4], *[f"{c} {i}" for c in CLASHING]) for i, r in enumerate(rows)], schema)
    docs = docs.union(docs.limit(5)).checkpoint()  # repeated rows
    out = stage[1](spark, docs, "")
    assert out.columns == docs.columns
    found = out.collect()
    assert len(found) > 20
    for r in found:
        places = {r[c].removeprefix(f"{c} ") for c in CLASHING}
        assert len(places) == 1
        assert r.doc_id == rows[int(places.pop())][0]
    assert stage[1](spark, docs.limit(0), "").count() == 0


def test_whole_pipeline(spark, rows, tmp_path):
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id bigint, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.agg(F.max("length")).first()[0] <= 2048
    assert pieces.select("doc_id").distinct().count() > 10  # most texts are made of the same twelve passages


def test_mixed_documents_stay_whole(spark, docs, rows, none):
    found = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert found.keys() <= {r[1] for r in rows} and sum(found.values()) > len(rows)
    assert corpus_pipeline.mix_sources(spark, none, "").count() == 0


def test_fingerprints_and_groups_as_by_brute_force(docs, rows, none):
    def fingerprint(text):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(rows))]
    smallest = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None) for g in set(group)}
    want = Counter((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group, strict=True))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    assert simhash.near_duplicates(none).count() == 0


def test_statistics_as_by_brute_force():
    texts = [*made_up_texts(), "# a\nb\n\n# a\n \nb | c\n# a"]
    found = quality.statistics(pa.array(texts))
    for i, text in enumerate(texts):
        words = words_of(text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
        assert tuple(found[c][i] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_forest_rejects_what_is_labelled_bad(spark, none):
    rng = np.random.default_rng(2)  # made-up prose, and the same with signs after each word
    prose = [" ".join(f"word{x}" for x in rng.integers(0, 10_000, 60)) for _ in range(400)]
    texts = [t.replace(" ", "$$$ ") if i % 8 == 0 else t for i, t in enumerate(prose)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(0, 400, 2)], "doc_id bigint, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(docs, labels).collect()}
    assert all(kept[i] == (i % 8 > 0) for i in range(400))
    assert quality.judge(none, labels).count() == 0
    assert quality.judge(docs, labels.limit(0)).where("kept").count() == 400


def test_forest_rejects_few_signs_beside_many(spark):
    rng = np.random.default_rng(6)  # made-up prose with longer and shorter words, and the same with signs after each word
    texts = []
    for i in range(800):
        words = [f"word{x}" + "e" * (i * 7 % 800 // 100) for x in rng.integers(1000, 10_000, 60)]
        texts.append(({0: "#", 1: "#####"}.get(i % 16, "") + " ").join(words) + "\nThe end." * (2 + i % 6) * (i % 5 == 0))
    counts = quality.statistics(pa.array(texts))
    assert np.allclose((counts["n_symbols"] / counts["word_chars"])[:2], [0.1, 0.4], atol=0.03)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 16 > 1)) for i in range(800)], "doc_id bigint, quality int")
    assert all(r.kept == (r.doc_id % 16 > 1) for r in quality.judge(docs, labels).collect())


def test_forest_threshold_is_set_on_every_labelled_document(spark):
    # Made-up prose; the documents with signs come last in the order of their ids' hashes.
    n = F.row_number().over(Window.orderBy(F.xxhash64("doc_id")))
    ids = spark.range(20_500).withColumnRenamed("id", "doc_id").withColumn("quality", (n <= 20_400).cast("int"))
    prose = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(24)), lambda i: F.crc32(F.concat_ws(":", "doc_id", i).cast("binary"))), " ")
    docs = ids.withColumn("text", F.when(F.col("quality") == 1, prose).otherwise(F.replace(prose, F.lit(" "), F.lit("$$$ ")))).checkpoint()
    found = quality.judge(docs.select("doc_id", "text"), docs.select("doc_id", "quality")).join(docs, "doc_id")
    assert {(r.quality, r.kept): r["count"] for r in found.groupBy("quality", "kept").count().collect()} == {(1, True): 20_400, (0, False): 100}


def test_threshold_is_the_same_however_scores_are_dealt(spark):
    rng = np.random.default_rng(3)  # made-up scores, many of them equal
    rows = [(float(s), bool(rng.random() > s * 1.1)) for s in rng.integers(0, 1000, 5000) / 1000]
    cuts = sorted({s for s, _ in rows}, reverse=True)
    gains = [sum(-10.0 if good else 1.0 for s, good in rows if s >= cut) for cut in cuts]
    best = int(np.argmax(gains))
    scored = spark.createDataFrame(rows, "anomaly double, good boolean")
    assert gains[best] > 0 and quality.threshold(scored) == np.mean(cuts[best : best + 2])
    assert quality.threshold(scored.where("good")) == quality.threshold(scored.limit(0)) == np.inf


def test_languages_and_spans(spark, none):
    rng = np.random.default_rng(4)  # made-up languages: each has its own syllables
    syllables = {"aa": ["ka", "lo", "mi", "ra"], "bb": ["sch", "und", "er", "ung"], "cc": ["да", "не", "то", "ко"]}

    def text(lang, n=40):
        return " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(n))

    known = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 30)]
    model = language.learn(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    asked = [(i, text(lang)) for i, lang in enumerate(list(syllables) * 5)]
    odd = [(100, None), (101, "123 ..."), (102, text("aa", 30) + " " + text("bb", 10)), (None, text("cc"))]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked + odd, "doc_id bigint, text string"), model).collect()}
    assert all(found[i].lang_pred == lang for i, lang in enumerate(list(syllables) * 5))
    assert found[100].lang_pred == found[101].lang_pred == "und" and found[None].lang_pred == "cc"
    assert [tuple(s) for s in found[102].spans] == [(0, 30, "aa"), (30, 40, "bb")] and found[102].score == 0.75
    assert language.identify(none, model).count() == 0
    assert not language.learn(none).languages


def test_search_finds_the_best_of_all(docs, rows, none):
    corpus = [(r[0], Counter(words_of(r[1]))) for r in rows]
    df = Counter(w for _, c in corpus for w in c)
    mean = sum(sum(c.values()) for _, c in corpus) / len(corpus)

    def score(query, doc):
        norm = 1.2 * (0.25 + 0.75 * sum(doc.values()) / mean)
        return sum(math.log(1 + (len(corpus) - df[w] + 0.5) / (df[w] + 0.5)) * doc[w] * 2.2 / (doc[w] + norm) for w in query if w in doc)

    found = {}
    for r in search.top_documents(docs.repartition(40), docs.where("doc_id % 9 = 0"), k=4).collect():
        found.setdefault(r.query_id, []).append(r)
    for i, query in corpus:
        if i is not None and i % 9 == 0:
            want = sorted((s for _, doc in corpus if (s := score(query, doc)) > 0), reverse=True)[:4]
            assert np.allclose([r.score for r in sorted(found.get(i, []), key=lambda r: r.rank)], want)
    assert search.top_documents(none, docs).count() == search.top_documents(docs, none).count() == 0


def test_search_index_is_held_in_memory_shard_by_shard(spark):
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.glob("arenaloom-index-*"))
    docs = spark.range(5).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 900_000).alias("text")).coalesce(1)
    assert search.top_documents(docs, docs.where("doc_id = 0"), k=2).count() == 2
    (index,) = set(folder.glob("arenaloom-index-*")) - before
    files = [pq.ParquetFile(f).metadata for f in index.glob("*.parquet")]
    assert max(f.num_rows for f in files) > 1
    assert all(f.row_group(i).num_rows == 1 for f in files for i in range(f.num_row_groups))


@pytest.mark.parametrize("columns", [["text", "id", "doc_id", "row"], ["lang"]])
def test_kept_columns_come_back_unchanged(docs, rows, columns):
    model = language.learn(docs)
    want = Counter(map(tuple, docs.select(columns).collect()))
    for found in (language.identify(docs, model, keep=columns), substrings.remove_repeats(docs, keep=columns)):
        assert Counter(map(tuple, found.select("row.*").collect())) == want
