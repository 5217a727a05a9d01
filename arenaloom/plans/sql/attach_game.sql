SELECT m.src_seq, g.game_id, g.game_order, g.tournaments_after, g.matches_after
FROM raw_matches m JOIN game_config g ON m.wiki = g.wiki
