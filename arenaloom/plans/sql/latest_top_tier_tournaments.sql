SELECT row_number() OVER (ORDER BY end_date DESC, pagename, src_seq)::INT AS rank, pagename, name, end_date FROM (
  SELECT src_seq, pagename, name, CASE WHEN regexp_full_match(enddate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(enddate, 4) <> '0000' THEN try_strptime(enddate, '%Y-%m-%d')::DATE END AS end_date FROM raw_tournaments WHERE tier = '1'
) WHERE end_date < DATE '2025-06-01'
ORDER BY end_date DESC, pagename, src_seq LIMIT 3
