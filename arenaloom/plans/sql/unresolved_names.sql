WITH {warehouse_tables},
lost AS (
  SELECT f.*, n.reject_reason FROM fm_names f JOIN normalized_matches n ON n.src_seq = f.src_seq AND n.game_id = f.game_id
  WHERE n.reject_reason IN ('unknown_tournament', 'unknown_team')
),
named AS (
  SELECT 'tournament' AS kind, game_id, label AS name FROM lost WHERE reject_reason = 'unknown_tournament'
  UNION ALL
  SELECT 'team', game_id, unnest(list_distinct([name_1, name_2])) FROM lost WHERE reject_reason = 'unknown_team'
),
unknown AS (
  SELECT kind, game_id, name, count(*)::BIGINT AS matches FROM named n
  WHERE name <> '' AND NOT (kind = 'team' AND EXISTS (FROM teams t WHERE t.game_id = n.game_id AND t.team_name = n.name))
  GROUP BY ALL
),
stored AS (
  SELECT 'team' AS kind, game_id, team_name AS name FROM teams UNION ALL SELECT 'tournament', game_id, tournament_name FROM tournaments
),
normals AS (
  SELECT *, regexp_replace(regexp_replace(replace(lower(name), '_', ' '), '{ws}+', ' ', 'g'), '^ | $', '', 'g') AS normal
  FROM (SELECT kind, game_id, name, false AS is_stored FROM unknown UNION ALL SELECT *, true FROM stored)
),
hits AS (
  SELECT u.kind, u.game_id, u.name, s.name AS suggestion, trim(substr(u.normal, length(s.normal) + 1)) AS rest,
    row_number() OVER (PARTITION BY u.kind, u.game_id, u.name ORDER BY length(s.normal) DESC, s.name) AS place
  FROM normals u JOIN normals s ON s.kind = u.kind AND s.game_id = u.game_id AND starts_with(u.normal, s.normal)
  WHERE NOT u.is_stored AND s.is_stored AND s.normal <> ''
    AND NOT regexp_matches(substr(u.normal, length(s.normal) + 1, 1), '[\p{L}\p{Nd}]')
)
SELECT u.*, h.suggestion, h.rest FROM unknown u LEFT JOIN hits h ON h.kind = u.kind AND h.game_id = u.game_id AND h.name = u.name AND h.place = 1
