SELECT src_seq, wiki, pagename, id, joindate FROM raw_squad
WHERE status = 'active' AND (leavedate IS NULL OR leavedate IN ('', '0000-00-00', '0000-01-01'))
