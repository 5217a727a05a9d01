"""Corpus jobs: each reads the tables of one folder and returns a DataFrame.

They apply the operators of this package to whole tables and reduce the operators' outputs (ids,
texts, pieces) to checksums and counts that can be compared between runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom.llm import html, huffman, language, licenses, mixing, packing, quality, search, sharding, simhash, substrings
from arenaloom.llm.tokens import tokenizer_file
from arenaloom.session import shared_dir
from arenaloom.sources.raw import read_raw


def coded_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as Huffman-coded files and read them back.

    Per document: ``start`` (ids of all documents before it), ``n_tokens`` and a checksum of its ids.
    """
    path = f"{shared_dir(spark)}/arenaloom-ids-{uuid.uuid4().hex}"
    huffman.write_ids(read_raw(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return huffman.read_ids(spark, path).select(
        F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents' tokens in training sequences of at most 2048, beside similar documents."""
    pieces = packing.pack(read_raw(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those whose language is known.

    ``held_out`` marks the other third, on which the predictions can be judged.
    """
    docs = read_raw(spark, root, "documents")
    model = language.learn(docs.where(~language.held_out() & F.col("doc_id").isNotNull()))
    found = language.identify(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with 24 shards of near equal bytes, words and rows."""
    dealt = sharding.assign_shards(read_raw(spark, root, "documents"), shards=24)
    law, none = F.lit("bytes"), F.lit(None).cast("int")  # shards are equal in size and aren't kept when their number grows
    return dealt.select("doc_id", "size", "text_crc32", law.alias("law"), "shard", "slot", none.alias("grown_shard"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, repeats counted."""
    mixed = mixing.mix(read_raw(spark, root, "documents"))
    taken = F.col("copies") * F.col("size") + F.col("extra_words")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document, and whether the rules and the isolation forest keep it."""
    return quality.judge(read_raw(spark, root, "documents"), read_raw(spark, root, "labels"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id among its near copies."""
    shared_dir(spark)
    return simhash.near_duplicates(read_raw(spark, root, "documents"))


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier document has, too."""
    left = substrings.remove_repeats(read_raw(spark, root, "documents"), size=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    texts = html.extract(read_raw(spark, root, "pages"), keep=("url",))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents by BM25 for each document whose id is divisible by 100, with its whole text as the query."""
    docs = read_raw(spark, root, "documents")
    return search.top_documents(docs, docs.where("doc_id % 100 = 0"), k=10)


# Phrases that name a licence by themselves, and its label.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document, by set phrases and by the notices of common licences."""
    found = licenses.scan(read_raw(spark, root, "documents"), phrases=LICENSE_PHRASES)
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
