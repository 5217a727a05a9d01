SELECT (row_number() OVER (ORDER BY enddate DESC NULLS LAST, src_seq) - 1 - 1000)::INT AS position, src_seq, pagename, enddate
FROM raw_tournaments
ORDER BY enddate DESC NULLS LAST, src_seq LIMIT 1000 OFFSET 1000
