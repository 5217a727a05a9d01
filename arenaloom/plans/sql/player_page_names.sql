SELECT src_seq, CASE WHEN contains(link, '/') THEN regexp_extract(link, '[^/]*$') END AS page_name FROM raw_squad
