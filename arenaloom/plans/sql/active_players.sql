SELECT src_seq, wiki, id, nationality, birthdate, status, type FROM raw_players
WHERE status = 'Active' AND type IN ('Player', 'player')
