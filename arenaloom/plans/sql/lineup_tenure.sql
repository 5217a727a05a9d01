-- Every day of every membership is listed, and each player's days are numbered within unbroken runs.
WITH {warehouse_tables},
members AS (
  SELECT DISTINCT g.game_id,
    NULLIF(regexp_replace(replace(COALESCE(NULLIF(s.newteam, ''), NULLIF(s.pagename, '')), '_', ' '), '^{ws}+|{ws}+$', '', 'g'), '') AS team_name,
    NULLIF(s.id, '') AS nickname, d.join_date, COALESCE(d.leave_date, CASE WHEN lower(s.status) = 'active' THEN DATE '2025-06-02' END) AS leave_date
  FROM raw_squad s JOIN cfg g ON s.wiki = g.wiki JOIN {rows:classify_squad_members} c USING (src_seq)
  JOIN (SELECT src_seq,
      CASE WHEN regexp_full_match(joindate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(joindate, 4) <> '0000' THEN try_strptime(joindate, '%Y-%m-%d')::DATE END AS join_date,
      CASE WHEN regexp_full_match(leavedate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(leavedate, 4) <> '0000' THEN try_strptime(leavedate, '%Y-%m-%d')::DATE END AS leave_date
    FROM raw_squad) d USING (src_seq)
  WHERE NOT c.is_staff
),
days AS (
  SELECT DISTINCT game_id, team_name, nickname, unnest(range(join_date, leave_date, INTERVAL 1 DAY))::DATE AS day
  FROM members WHERE team_name IS NOT NULL AND nickname IS NOT NULL AND leave_date > join_date
),
runs AS (
  SELECT *, day - (row_number() OVER (PARTITION BY game_id, team_name, nickname ORDER BY day))::INT AS run FROM days
),
tenures AS (
  SELECT *, day - min(day) OVER (PARTITION BY game_id, team_name, nickname, run) AS lasted FROM runs
),
sides AS (
  SELECT series_lp_matchid, 1 AS side, team1_id AS team_id, series_date::DATE AS day FROM match_series
  UNION ALL SELECT series_lp_matchid, 2, team2_id, series_date::DATE FROM match_series
)
SELECT s.series_lp_matchid, s.side, s.team_id, count(t.nickname) AS players,
  count(t.nickname) FILTER (t.lasted < 90) AS newcomers, avg(t.lasted) AS mean_days
FROM sides s JOIN teams m USING (team_id)
LEFT JOIN tenures t ON t.game_id = m.game_id AND t.team_name = m.team_name AND t.day = s.day
GROUP BY ALL
