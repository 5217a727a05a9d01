SELECT game_id, src_seq, match2id FROM (
  SELECT g.game_id, m.src_seq, m.match2id, row_number() OVER (PARTITION BY g.game_id ORDER BY m.src_seq) AS rn
  FROM raw_matches m JOIN game_config g ON m.wiki = g.wiki
) WHERE rn <= 500
