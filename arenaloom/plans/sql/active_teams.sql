SELECT src_seq, wiki, pagename, name, region, status FROM raw_teams WHERE status = 'active'
