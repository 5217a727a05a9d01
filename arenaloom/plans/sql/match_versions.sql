WITH entries AS (
  SELECT m.src_seq, g.game_id, regexp_replace(m.match2id, '^{ws}+|{ws}+$', '', 'g') AS match2id, m.fetched_at,
    CASE WHEN json_valid(match2opponents) AND json_type(match2opponents) = 'ARRAY' THEN json_extract(match2opponents, ['$[0]', '$[1]']) END AS e
  FROM raw_matches m JOIN game_config g ON m.wiki = g.wiki
),
named AS (
  SELECT * EXCLUDE (e), list_transform(COALESCE(e, [NULL, NULL]), lambda x:
    CASE WHEN json_type(x) = 'OBJECT' THEN regexp_replace(replace(COALESCE(
      CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN NULLIF(x->>'$.name', '') END,
      CASE WHEN json_type(x, '$.pagename') = 'VARCHAR' THEN NULLIF(x->>'$.pagename', '') END,
      CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN NULLIF(x->>'$.id', '') END), '_', ' '), '^{ws}+|{ws}+$', '', 'g') END) AS names
  FROM entries WHERE match2id <> ''
),
records AS (
  SELECT game_id, match2id, fetched_at, row(t.series_ts, names[1], names[2], n.team1_score, n.team2_score, n.best_of, o.winner_side, o.is_forfeit) AS content,
    t.series_ts, names[1] AS name_1, names[2] AS name_2, n.team1_score, n.team2_score, n.best_of, o.winner_side, o.is_forfeit
  FROM named JOIN {rows:clean_timestamps} t USING (src_seq) JOIN {rows:coerce_match_numbers} n USING (src_seq) JOIN {rows:match_outcomes} o USING (src_seq)
  QUALIFY row_number() OVER (PARTITION BY game_id, match2id, fetched_at ORDER BY src_seq) = 1
),
starts AS (
  SELECT * FROM records
  WINDOW w AS (PARTITION BY game_id, match2id ORDER BY fetched_at)
  QUALIFY row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
)
SELECT game_id, match2id, (row_number() OVER w)::INT AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
  series_ts, name_1, name_2, team1_score, team2_score, best_of, winner_side, is_forfeit
FROM starts WINDOW w AS (PARTITION BY game_id, match2id ORDER BY fetched_at)
