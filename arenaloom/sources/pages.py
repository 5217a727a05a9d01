"""Landed response pages of a paged fetch -> records.

Each landed row is one response page: ``body`` is JSON ``{"result": [...]}`` with
optional ``error`` / ``warning`` members.  Pages of one extract sit at offsets
0, L, 2L, ... (L = ``page_limit``).  Parsing uses ``try_parse_json`` into a VARIANT, so
a truncated or non-JSON body simply yields no records instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaloom.functions import opponents as O

RECORD_FIELDS = ("pagename", "name", "status", "region", "id")


def _parsed(pages: DataFrame) -> DataFrame:
    v = F.try_parse_json("body")
    result = F.try_variant_get(v, "$.result", "array<variant>")
    return pages.withColumn("_result", F.when(O.is_object(v), result))


def scan_pages(pages: DataFrame) -> DataFrame:
    """One row per element of the result list of each usable page.

    A page is usable when its body is a JSON object whose ``result`` member is a list;
    ``error`` / ``warning`` beside a valid list do not spoil it.  ``src_seq`` is
    ``page_offset + pos``.  Repeated pages are not merged here.
    """
    p = _parsed(pages).where(F.col("_result").isNotNull())
    rec = p.select(
        "extract_id", "endpoint", "wiki", "page_offset",
        F.posexplode("_result").alias("pos", "record"),
    )
    fields = {f: O.string_value(O.member(F.col("record"), f"$.{f}")) for f in RECORD_FIELDS}
    return rec.select(
        "extract_id", "endpoint", "wiki", "page_offset",
        F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos")).alias("src_seq"),
        *[c.alias(k) for k, c in fields.items()],
        F.to_json("record").alias("record_json"),
    )


def page_status(pages: DataFrame) -> DataFrame:
    """One row per distinct (extract_id, page_offset) with usable flag and record count."""
    p = _parsed(pages).select(
        "extract_id", "endpoint", "wiki", "page_offset", "page_limit",
        F.col("_result").isNotNull().alias("usable"),
        F.coalesce(F.array_size("_result"), F.lit(0)).alias("n"),
    )
    # Copies of a page (same extract and offset) are the same page.
    first = p.groupBy("extract_id", "page_offset").agg(
        F.min_by(F.struct("endpoint", "wiki", "page_limit", "usable", "n"), F.lit(0)).alias("s")
    )
    return first.select("extract_id", "page_offset", "s.*")


def assemble_extract(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide which pages form each extract's fetched result and whether it is complete.

    Pages are walked in offset order.  A missing offset or an unusable page stops the
    walk, is not kept, and leaves the extract incomplete.  A usable empty page stops it
    and completes it.  A short page is kept, stops it and completes it.  Running out of
    full pages leaves the extract incomplete.

    Returns (summary per extract, kept records with ``src_seq = offset + position``).
    The walk runs over page-level rows (one row per page, not per record): aggregates per
    extract and an anti join per page find where it stops.
    """
    st = page_status(pages).where(
        (F.col("page_offset") >= 0) & (F.col("page_offset") % F.col("page_limit") == 0)
    )
    st = st.withColumn("page_no", (F.col("page_offset") / F.col("page_limit")).cast("bigint"))
    # The first missing page number: 0 when page 0 is absent, else the smallest p + 1 with
    # page p present and page p + 1 absent.  An anti join on (extract, page number) finds
    # the gaps, so no task holds all pages of one extract.
    nums = st.select("extract_id", "page_no")
    gaps = nums.join(
        nums.select("extract_id", (F.col("page_no") - 1).alias("page_no")), ["extract_id", "page_no"], "left_anti"
    ).groupBy("extract_id").agg((F.min("page_no") + 1).alias("first_gap"))
    per = st.groupBy("extract_id").agg(
        F.min_by(F.struct("endpoint", "wiki"), "page_no").alias("e"),
        F.min("page_no").alias("first_page"),
        F.min(F.when(~F.col("usable"), F.col("page_no"))).alias("bad_at"),
        F.min(F.when(F.col("usable") & (F.col("n") < F.col("page_limit")), F.col("page_no"))).alias("short_at"),
    ).join(gaps, "extract_id")
    missing_at = F.when(F.col("first_page") > 0, F.lit(0)).otherwise(F.col("first_gap"))
    big = F.lit(2**62)
    stop_fail = F.least(missing_at, F.coalesce("bad_at", big))
    short_at = F.coalesce("short_at", big)
    per = per.select(
        "extract_id",
        F.col("e.endpoint").alias("endpoint"),
        F.col("e.wiki").alias("wiki"),
        F.when(short_at < stop_fail, short_at).otherwise(stop_fail).alias("stop_at"),
        (short_at < stop_fail).alias("complete"),
    )
    kept_pages = st.join(per.select("extract_id", "stop_at", "complete"), "extract_id").where(
        (F.col("page_no") < F.col("stop_at"))
        | (F.col("complete") & (F.col("page_no") == F.col("stop_at")) & (F.col("n") > 0))
    )
    summary = (
        kept_pages.groupBy("extract_id")
        .agg(F.count(F.lit(1)).cast("int").alias("pages_kept"), F.sum("n").cast("bigint").alias("records_kept"))
        .join(per, "extract_id", "right")
        .select(
            "extract_id", "endpoint", "wiki",
            F.coalesce("pages_kept", F.lit(0)).cast("int").alias("pages_kept"),
            F.coalesce("records_kept", F.lit(0)).cast("bigint").alias("records_kept"),
            "complete",
        )
    )
    recs = scan_pages(pages).dropDuplicates(["extract_id", "page_offset", "pos"])
    records = recs.join(kept_pages.select("extract_id", "page_offset"), ["extract_id", "page_offset"], "left_semi")
    records = records.join(per.select("extract_id", "complete"), "extract_id")
    return summary, records
