SELECT src_seq, CASE WHEN regexp_full_match(startdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(startdate, 4) <> '0000' THEN try_strptime(startdate, '%Y-%m-%d')::DATE END AS start_date, CASE WHEN regexp_full_match(enddate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(enddate, 4) <> '0000' THEN try_strptime(enddate, '%Y-%m-%d')::DATE END AS end_date FROM raw_tournaments
