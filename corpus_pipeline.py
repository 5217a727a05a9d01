"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet and read again
as the next stage's ``docs``.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaloom.llm import language, mixing, packing, simhash, substrings
from arenaloom.llm.tokens import tokenizer_file
from arenaloom.session import shared_dir
from arenaloom.sources.raw import read_raw


def keyed(docs: DataFrame) -> DataFrame:
    """Each document as a ``row`` beside its text, its source and a ``key``, so that none of its columns is in the way.

    Rows may share an id or lack one, so the key has a checksum of the whole row, too; null ids come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64(*docs.columns).alias("content"))
    return docs.select(F.struct(*docs.columns).alias("row"), "text", "source", key.alias("key"))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language, and fill in the language where it isn't known.

    The languages are learnt from the documents that have one.  If none has, all documents stay.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs
    found = language.identify(docs, model, keep=docs.columns)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(
        *[F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else f"row.{c}" for c in docs.columns]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Repeated rows are copies of each other, and so are all null and empty texts.  An empty table stays empty.
    """
    shared_dir(spark)
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows, id_col="key")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return rows.join(first, "key").dropDuplicates(["key"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes.

    So do null and empty texts.  Rows that share an id aren't compared with each other.  An empty table stays empty.
    """
    left = substrings.remove_repeats(docs, keep=docs.columns)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept"))
    new = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return left.where(F.coalesce(text, F.lit("")) != "").select(*[new.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents until each source has its target share of words.

    Where the mix takes only a part of a document, a draw by that part decides on one more copy or none.
    Repeated rows share the copies that all of them get.  A null source is a source of its own, and texts without
    words are kept or left out like their source.  An empty table stays empty.
    """
    rows = keyed(docs)
    drawn = F.pmod(F.xxhash64("key", F.lit("part")), F.greatest("size", F.lit(1))) < F.col("extra_words")
    copies = mixing.mix(rows, id_col="key").groupBy("key").agg(F.sum(F.col("copies") + drawn.cast("int")).alias("copies"))
    mixed = rows.dropDuplicates(["key"]).join(copies, "key").where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of at most 2048, beside similar documents.

    A null or empty text has its end token only; repeated rows are placed each for itself; an empty table gives no piece.
    """
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language identification", identify_languages),
    ("near-copy removal", drop_near_copies),
    ("repeated-passage removal", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written to the shared folder."""
    docs = read_raw(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/arenaloom-corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
