-- Placement records matched to loaded tournaments (cleaned name, game, start date) and
-- teams (exact name in the game); 'n' and 'a-b' placements parsed, others dropped; the
-- lowest src_seq wins per (tournament, team).
pl AS (
  SELECT r.src_seq, g.game_id,
    regexp_replace(replace(NULLIF(r.tournament, ''), '_', ' '), '^{ws}+|{ws}+$', '', 'g') AS tournament_name,
    CASE WHEN regexp_full_match(r.startdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(r.startdate, 4) <> '0000'
         THEN try_strptime(r.startdate, '%Y-%m-%d')::DATE END AS start_date,
    r.opponentname AS team_name, r.placement, r.prizemoney, r.currency
  FROM raw_placements r JOIN cfg g ON r.wiki = g.wiki
),
matched AS (
  SELECT pl.*, t.tournament_id, tm.team_id,
    CASE WHEN regexp_full_match(placement, '[0-9]+') THEN TRY_CAST(placement AS INTEGER)
         WHEN regexp_full_match(placement, '[0-9]+-[0-9]+') THEN TRY_CAST(split_part(placement, '-', 1) AS INTEGER) END AS lo,
    CASE WHEN regexp_full_match(placement, '[0-9]+') THEN TRY_CAST(placement AS INTEGER)
         WHEN regexp_full_match(placement, '[0-9]+-[0-9]+') THEN TRY_CAST(split_part(placement, '-', 2) AS INTEGER) END AS hi
  FROM pl
  JOIN tournaments t ON t.tournament_name = pl.tournament_name AND t.game_id = pl.game_id AND t.start_date = pl.start_date
  JOIN teams tm ON tm.team_name = pl.team_name AND tm.game_id = pl.game_id
),
placements AS (
  SELECT tournament_id, team_id, placement AS placement_string, lo AS numeric_placement_lower,
    hi AS numeric_placement_upper,
    CASE WHEN NOT regexp_matches(prizemoney, '[$,]') THEN TRY_CAST(prizemoney AS DECIMAL(20,4)) END AS earnings,
    NULLIF(currency, '') AS earnings_currency
  FROM matched WHERE lo IS NOT NULL AND hi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tournament_id, team_id ORDER BY src_seq) = 1
)
