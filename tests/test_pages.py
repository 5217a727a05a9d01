"""Assembling paged extracts from landed response pages (bodies made up for the tests)."""

import json

from arenaloom.sources.pages import assemble_extract, scan_pages


def page(extract, offset, records=None, raw=None, error=False):
    body = raw if raw is not None else json.dumps(
        {"result": [{"pagename": f"p{offset + i}", "name": f"n{i}"} for i in range(records)], **({"error": "x"} if error else {})}
    )
    return (extract, "team", "w", offset, 2, None, body)


def test_extract_cases(spark):
    rows = [
        *[page(1, o, n) for o, n in [(0, 2), (2, 2), (4, 1)]],
        *[page(2, o, n) for o, n in [(0, 2), (2, 0)]],
        *[page(3, o, n) for o, n in [(0, 1), (2, 2)]],
        page(4, 0, 1, error=True),
        page(5, 0, 2), page(5, 2, raw='{"result": [tru'), page(5, 4, 2),
        page(6, 0, 2), page(6, 4, 1),
        page(7, 0, 2), page(7, 2, 2),
        page(8, 0, 2), page(8, 0, 2), page(8, 2, 1),
        page(9, 0, raw='{"error": "quota"}'),
        page(10, 2, 2), page(10, 4, 1),          # no page at offset 0
        page(11, -2, 2), page(11, 0, 1),         # an offset before 0 is not part of the walk
    ]
    df = spark.createDataFrame(
        rows, "extract_id bigint, endpoint string, wiki string, page_offset bigint, page_limit int, fetched_at timestamp_ntz, body string"
    )
    summary, records = assemble_extract(df)
    got = {r.extract_id: (r.pages_kept, r.records_kept, r.complete) for r in summary.collect()}
    assert got == {
        1: (3, 5, True), 2: (1, 2, True), 3: (1, 1, True), 4: (1, 1, True), 5: (1, 2, False),
        6: (1, 2, False), 7: (2, 4, False), 8: (2, 3, True), 9: (0, 0, False),
        10: (0, 0, False), 11: (1, 1, True),
    }
    per_extract = {}
    for r in records.collect():
        per_extract.setdefault(r.extract_id, []).append(r.src_seq)
    assert sorted(per_extract[1]) == [0, 1, 2, 3, 4]
    assert sorted(per_extract[8]) == [0, 1, 2]
    scanned = scan_pages(df)
    assert scanned.where("extract_id = 5").count() == 4
    assert scanned.where("extract_id = 9").count() == 0
