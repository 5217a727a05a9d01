-- The warehouse load stated in DuckDB SQL: CTEs that end in teams, players, tournaments,
-- team_rosters and match_series.  {ws} stands for the whitespace character class.
cfg AS (
  SELECT * FROM game_config WHERE wiki IS NOT NULL
),
t_norm AS (
  SELECT t.src_seq, COALESCE(NULLIF(t.name, ''), NULLIF(t.pagename, '')) AS team_name, g.game_id, t.region,
    COALESCE(NULLIF(CASE
        WHEN map_contains(t.locations, 'country') THEN map_extract_value(t.locations, 'country')
        WHEN map_contains(t.locations, 'country1') THEN map_extract_value(t.locations, 'country1')
        WHEN map_contains(t.locations, 'city1') THEN map_extract_value(t.locations, 'city1')
        WHEN map_contains(t.locations, 'region1') THEN map_extract_value(t.locations, 'region1') END, ''),
      NULLIF(t.region, '')) AS location
  FROM raw_teams t JOIN cfg g ON t.wiki = g.wiki
  WHERE t.status = 'active'
),
t_load AS (
  SELECT team_name, game_id,
    arg_max(region, CASE WHEN region IS NOT NULL THEN src_seq END) AS region,
    arg_max(location, CASE WHEN location IS NOT NULL THEN src_seq END) AS location
  FROM t_norm WHERE team_name IS NOT NULL GROUP BY team_name, game_id
),
p_norm AS (
  SELECT p.src_seq, NULLIF(p.id, '') AS player_nickname, g.game_id,
    CASE WHEN regexp_full_match(p.birthdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(p.birthdate, 4) <> '0000'
         THEN try_strptime(p.birthdate, '%Y-%m-%d')::DATE END AS birth_date,
    p.nationality, p.status,
    COALESCE(NULLIF(map_extract_value(p.extradata, 'role'), ''), NULLIF(map_extract_value(p.extradata, 'role2'), '')) AS curr_role,
    p.type
  FROM raw_players p JOIN cfg g ON p.wiki = g.wiki
  WHERE p.status = 'Active' AND p.type IN ('Player', 'player')
),
p_load AS (
  SELECT player_nickname, game_id,
    arg_max(birth_date, CASE WHEN birth_date IS NOT NULL THEN src_seq END) AS birth_date,
    arg_max(nationality, CASE WHEN nationality IS NOT NULL THEN src_seq END) AS nationality,
    arg_max(status, CASE WHEN status IS NOT NULL THEN src_seq END) AS status,
    arg_max(curr_role, CASE WHEN curr_role IS NOT NULL THEN src_seq END) AS curr_role,
    arg_max(type, CASE WHEN type IS NOT NULL THEN src_seq END) AS type
  FROM p_norm WHERE player_nickname IS NOT NULL GROUP BY player_nickname, game_id
),
tr_dates AS (
  SELECT t.*, g.game_id, g.tournaments_after,
    CASE WHEN regexp_full_match(t.startdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(t.startdate, 4) <> '0000'
         THEN try_strptime(t.startdate, '%Y-%m-%d')::DATE END AS start_date,
    CASE WHEN regexp_full_match(t.enddate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(t.enddate, 4) <> '0000'
         THEN try_strptime(t.enddate, '%Y-%m-%d')::DATE END AS end_date,
    CASE WHEN regexp_full_match(t.prizepool, '{ws}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{ws}*')
         THEN TRY_CAST(regexp_replace(t.prizepool, '^{ws}+|{ws}+$', '', 'g') AS DOUBLE) END AS prize_raw
  FROM raw_tournaments t JOIN cfg g ON t.wiki = g.wiki
),
tr_elig AS (
  SELECT *, CASE WHEN NOT isnan(prize_raw) AND NOT isinf(prize_raw) THEN prize_raw END AS prize
  FROM tr_dates
  WHERE tiertype IS DISTINCT FROM 'Points' AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND start_date <= DATE '2025-06-01' AND (tournaments_after IS NULL OR start_date > tournaments_after)
),
tr_bounds AS (
  SELECT game_id, COALESCE(min(prize), 0.0) AS min_prize, COALESCE(max(prize), 0.0) AS max_prize
  FROM tr_elig GROUP BY game_id
),
tr_weighted AS (
  SELECT e.*,
    printf('%.2f',
      (CASE regexp_replace(COALESCE(e.tier, ''), '^{ws}+|{ws}+$', '', 'g')
         WHEN '1' THEN 100 WHEN '2' THEN 75 WHEN '3' THEN 50 WHEN '4' THEN 25
         WHEN 'Qualifier' THEN 15 ELSE 10 END)::DOUBLE * 0.7::DOUBLE
      + ((CASE WHEN e.prize IS NULL THEN 0.0
               WHEN b.max_prize > b.min_prize THEN least(1.0, greatest(0.0, (e.prize - b.min_prize) / (b.max_prize - b.min_prize)))
               WHEN b.max_prize = b.min_prize AND e.prize > 0 THEN 1.0 ELSE 0.0 END) * 100.0::DOUBLE) * 0.3::DOUBLE
    )::DECIMAL(5, 2) AS tournament_weight
  FROM tr_elig e JOIN tr_bounds b USING (game_id)
),
tr_norm AS (
  SELECT src_seq, COALESCE(NULLIF(name, ''), NULLIF(pagename, '')) AS tournament_name, game_id, tier, start_date, end_date, type,
    NULLIF(map_extract_value(locations, 'region1'), '') AS region,
    CASE WHEN NULLIF(map_extract_value(locations, 'city1'), '') IS NOT NULL AND NULLIF(map_extract_value(locations, 'country1'), '') IS NOT NULL
         THEN map_extract_value(locations, 'city1') || ', ' || map_extract_value(locations, 'country1')
         ELSE COALESCE(NULLIF(map_extract_value(locations, 'country1'), ''), NULLIF(map_extract_value(locations, 'city1'), ''),
                       NULLIF(map_extract_value(locations, 'region1'), '')) END AS location,
    CASE WHEN prize IS NOT NULL THEN COALESCE(TRY_CAST(regexp_replace(prizepool, '^{ws}+|{ws}+$', '', 'g') AS DECIMAL(20, 4)),
                                              TRY_CAST(prize AS DECIMAL(20, 4))) END AS prize_pool,
    tournament_weight
  FROM tr_weighted
  WHERE COALESCE(NULLIF(name, ''), NULLIF(pagename, '')) IS NOT NULL
),
tournaments AS (
  SELECT ('0x' || substr(md5(tournament_name || chr(31) || game_id || chr(31) || strftime(start_date, '%Y-%m-%d')), 1, 15))::BIGINT AS tournament_id,
    tournament_name, game_id,
    arg_max(tier, CASE WHEN tier IS NOT NULL THEN src_seq END) AS tier,
    start_date,
    arg_max(end_date, CASE WHEN end_date IS NOT NULL THEN src_seq END) AS end_date,
    arg_max(type, CASE WHEN type IS NOT NULL THEN src_seq END) AS type,
    arg_max(region, CASE WHEN region IS NOT NULL THEN src_seq END) AS region,
    arg_max(location, CASE WHEN location IS NOT NULL THEN src_seq END) AS location,
    arg_max(prize_pool, CASE WHEN prize_pool IS NOT NULL THEN src_seq END) AS prize_pool,
    arg_max(tournament_weight, CASE WHEN tournament_weight IS NOT NULL THEN src_seq END) AS tournament_weight
  FROM tr_norm GROUP BY tournament_name, game_id, start_date
),
sq AS (
  SELECT s.src_seq, g.game_id,
    NULLIF(regexp_replace(replace(COALESCE(NULLIF(s.newteam, ''), NULLIF(s.pagename, '')), '_', ' '), '^{ws}+|{ws}+$', '', 'g'), '') AS team_name,
    NULLIF(s.id, '') AS nickname,
    CASE WHEN regexp_replace(COALESCE(s.role, ''), '^{ws}+|{ws}+$', '', 'g') <> ''
         THEN regexp_replace(s.role, '^{ws}+|{ws}+$', '', 'g')
         ELSE COALESCE(regexp_replace(COALESCE(NULLIF(map_extract_value(s.extradata, 'role'), ''), NULLIF(map_extract_value(s.extradata, 'role2'), '')), '^{ws}+|{ws}+$', '', 'g'), '') END AS role_out,
    lower(regexp_replace(COALESCE(s.type, ''), '^{ws}+|{ws}+$', '', 'g')) AS typ,
    CASE WHEN regexp_full_match(s.joindate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(s.joindate, 4) <> '0000'
         THEN try_strptime(s.joindate, '%Y-%m-%d')::DATE END AS join_date,
    CASE WHEN regexp_full_match(s.leavedate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND left(s.leavedate, 4) <> '0000'
         THEN try_strptime(s.leavedate, '%Y-%m-%d')::DATE END AS leave_date,
    lower(s.status) AS status,
    COALESCE(NULLIF(lower(s.type), ''), 'Player') AS player_type,
    s.nationality
  FROM raw_squad s JOIN cfg g ON s.wiki = g.wiki
  WHERE s.status = 'active' AND (s.leavedate IS NULL OR s.leavedate IN ('', '0000-00-00', '0000-01-01'))
),
sq_flags AS (
  SELECT *,
    lower(role_out) IN ('coach', 'head coach', 'assistant coach', 'analyst', 'strategic coach', 'mental coach',
      'performance coach', 'manager', 'team manager', 'general manager', 'esports manager', 'performance manager',
      'ceo', 'founder', 'co-founder', 'chairman', 'owner', 'president', 'streamer', 'content creator',
      'commentator', 'caster', 'cfo', 'coo', 'staff', 'head of esports')
      OR typ IN ('coach', 'analyst', 'manager', 'caster', 'commentator', 'staff') AS is_staff,
    typ = 'substitute' AS is_substitute
  FROM sq
),
teams AS (
  SELECT ('0x' || substr(md5(k.team_name || chr(31) || k.game_id), 1, 15))::BIGINT AS team_id, k.team_name, k.game_id,
    l.region, l.location, false AS is_disbanded
  FROM (SELECT team_name, game_id FROM t_load UNION SELECT team_name, game_id FROM sq WHERE team_name IS NOT NULL) k
  LEFT JOIN t_load l ON l.team_name = k.team_name AND l.game_id = k.game_id
),
sq_players AS (
  SELECT nickname AS player_nickname, game_id,
    arg_max(nationality, CASE WHEN nationality IS NOT NULL THEN src_seq END) AS nationality,
    arg_max(role_out, src_seq) AS curr_role,
    arg_max(player_type, src_seq) AS type
  FROM sq WHERE team_name IS NOT NULL AND nickname IS NOT NULL GROUP BY nickname, game_id
),
players AS (
  SELECT ('0x' || substr(md5(COALESCE(p.player_nickname, s.player_nickname) || chr(31) || COALESCE(p.game_id, s.game_id)), 1, 15))::BIGINT AS player_id,
    COALESCE(p.player_nickname, s.player_nickname) AS player_nickname,
    p.birth_date,
    COALESCE(s.nationality, p.nationality) AS nationality,
    CASE WHEN s.player_nickname IS NOT NULL THEN 'active' ELSE p.status END AS status,
    COALESCE(s.curr_role, p.curr_role) AS curr_role,
    COALESCE(s.type, p.type) AS type,
    COALESCE(p.game_id, s.game_id) AS game_id
  FROM p_load p FULL OUTER JOIN sq_players s ON p.player_nickname = s.player_nickname AND p.game_id = s.game_id
),
roster_rows AS (
  SELECT ('0x' || substr(md5(team_name || chr(31) || game_id), 1, 15))::BIGINT AS team_id,
    ('0x' || substr(md5(nickname || chr(31) || game_id), 1, 15))::BIGINT AS player_id,
    nickname AS player_nickname, join_date, leave_date, is_substitute, role_out AS role_during_tenure, status, src_seq
  FROM sq_flags
  WHERE team_name IS NOT NULL AND nickname IS NOT NULL AND NOT is_staff AND join_date IS NOT NULL
),
team_rosters AS (
  SELECT ('0x' || substr(md5(team_id::VARCHAR || chr(31) || player_id::VARCHAR || chr(31) || strftime(join_date, '%Y-%m-%d')), 1, 15))::BIGINT AS roster_id,
    team_id, player_id, player_nickname, join_date, leave_date, is_substitute, role_during_tenure, status
  FROM (SELECT *, row_number() OVER (PARTITION BY team_id, player_id, join_date ORDER BY src_seq) AS rn FROM roster_rows)
  WHERE rn = 1
),
fm_parsed AS (
  SELECT m.*, g.game_id, g.game_order, g.matches_after,
    regexp_extract(m.date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?$',
                   ['y', 'mo', 'd', 'h', 'mi', 's', 'z']) AS p
  FROM raw_matches m JOIN cfg g ON m.wiki = g.wiki
  WHERE m.finished = 1
),
fm_ts AS (
  SELECT *,
    CASE WHEN p.y <> '' AND p.y <> '0000' AND try_strptime(p.y || '-' || p.mo || '-' || p.d, '%Y-%m-%d') IS NOT NULL
          AND COALESCE(TRY_CAST(NULLIF(p.h, '') AS INT), 0) < 24 AND COALESCE(TRY_CAST(NULLIF(p.mi, '') AS INT), 0) < 60 AND COALESCE(TRY_CAST(NULLIF(p.s, '') AS INT), 0) < 60
         THEN make_timestamp(TRY_CAST(p.y AS INT), TRY_CAST(p.mo AS INT), TRY_CAST(p.d AS INT), COALESCE(TRY_CAST(NULLIF(p.h, '') AS INT), 0), COALESCE(TRY_CAST(NULLIF(p.mi, '') AS INT), 0),
                             COALESCE(TRY_CAST(NULLIF(p.s, '') AS INT), 0)::DOUBLE)
              - to_minutes(CASE WHEN p.z IN ('', 'Z') THEN 0
                                ELSE (CASE WHEN left(p.z, 1) = '-' THEN -1 ELSE 1 END) * (TRY_CAST(substr(p.z, 2, 2) AS INT) * 60 + TRY_CAST(substr(p.z, 5, 2) AS INT)) END)
    END AS series_ts
  FROM fm_parsed
),
fm AS (
  SELECT *, series_ts::DATE AS series_day,
    NULLIF(regexp_replace(replace(tournament, '_', ' '), '^{ws}+|{ws}+$', '', 'g'), '') AS label
  FROM fm_ts
  WHERE series_ts < TIMESTAMP '2025-06-01 12:00:00' AND (matches_after IS NULL OR series_ts > matches_after)
),
stage_rules(k, pat) AS (
  VALUES
    (1, '{ws}*:{ws}*(Opening Stage|Challengers Stage|Legends Stage|Champions Stage|Playoffs|Group Stage|Finals|Qualifier|Main Event){ws}*$'),
    (2, '{ws}*-{ws}*(Opening Stage|Challengers Stage|Legends Stage|Champions Stage|Playoffs|Group Stage|Finals|Qualifier|Main Event){ws}*$'),
    (3, '{ws}+Play-In{ws}*$'),
    (4, '{ws}+Last Chance Qualifier{ws}*$'),
    (5, '{ws}+LCQ{ws}*$'),
    (6, '{ws}+Regional Finals{ws}*$'),
    (7, '{ws}+Stage [1-3]{ws}*$'),
    (8, '{ws}+Phase [1-3]{ws}*$')
),
cand_walk AS (
  SELECT * FROM (
    WITH RECURSIVE walk(label, k, base, cands) AS (
      SELECT label, 0, label, [label] FROM (
        SELECT DISTINCT NULLIF(regexp_replace(replace(tournament, '_', ' '), '^{ws}+|{ws}+$', '', 'g'), '') AS label
        FROM raw_matches WHERE NULLIF(regexp_replace(replace(tournament, '_', ' '), '^{ws}+|{ws}+$', '', 'g'), '') IS NOT NULL)
      UNION ALL
      SELECT label, k, base,
        CASE WHEN p2 IS NOT NULL AND p2 <> '' AND NOT list_contains(c2, p2) THEN list_append(c2, p2) ELSE c2 END
      FROM (
        SELECT label, k, base, c2,
          CASE WHEN contains(base, ' - ') THEN regexp_replace(split_part(base, ' - ', 1), '^{ws}+|{ws}+$', '', 'g') END AS p2
        FROM (
          SELECT label, k, base,
            CASE WHEN p1 IS NOT NULL AND p1 <> '' AND NOT list_contains(c1, p1) THEN list_append(c1, p1) ELSE c1 END AS c2
          FROM (
            SELECT label, k, base, c1,
              CASE WHEN contains(base, ':') THEN regexp_replace(split_part(base, ':', 1), '^{ws}+|{ws}+$', '', 'g') END AS p1
            FROM (
              SELECT label, k,
                CASE WHEN cut <> old_base AND cut <> '' THEN cut ELSE old_base END AS base,
                CASE WHEN cut <> old_base AND cut <> '' AND NOT list_contains(cands, cut) THEN list_append(cands, cut) ELSE cands END AS c1
              FROM (
                SELECT w.label, w.k + 1 AS k, w.base AS old_base, w.cands,
                  regexp_replace(regexp_replace(w.base, r.pat, '', 'i'), '^{ws}+|{ws}+$', '', 'g') AS cut
                FROM walk w JOIN stage_rules r ON r.k = w.k + 1
              )
            )
          )
        )
      )
    )
    SELECT label, cands FROM walk WHERE k = 8
  )
),
label_candidates AS (
  SELECT label, unnest(cands) AS candidate, unnest(range(len(cands)))::INT AS rank FROM cand_walk
),
probes AS (
  SELECT DISTINCT game_id, label, series_day FROM fm WHERE label IS NOT NULL
),
probe_hits AS (
  SELECT p.game_id, p.label, p.series_day, c.rank, t.tournament_id, t.start_date,
    COALESCE(t.start_date <= p.series_day AND p.series_day <= t.end_date, false) AS covers
  FROM probes p JOIN label_candidates c ON c.label = p.label
  JOIN tournaments t ON t.game_id = p.game_id AND t.tournament_name = c.candidate
  WHERE t.start_date IS NOT NULL
),
probe_best AS (
  SELECT game_id, label, series_day, tournament_id,
    CASE WHEN covers THEN 'interval' ELSE 'nearest' END AS matched_by, rank AS candidate_rank
  FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, label, series_day
      ORDER BY NOT covers, rank, abs(series_day - start_date), start_date) AS rn
    FROM probe_hits WHERE covers OR rank = 0
  ) WHERE rn = 1
),
fm_opp AS (
  SELECT f.*,
    CASE WHEN json_valid(f.match2opponents) THEN json_type(f.match2opponents) END AS opp_type,
    CASE WHEN json_valid(f.match2opponents) AND json_type(f.match2opponents) = 'ARRAY' THEN json_array_length(f.match2opponents) ELSE 0 END AS opp_count,
    CASE WHEN json_valid(f.bestof) THEN json_type(f.bestof) END AS bo_type
  FROM fm f
),
fm_entries AS (
  SELECT *,
    CASE WHEN opp_type = 'ARRAY' THEN json_extract(match2opponents, '$[0]') END AS e1,
    CASE WHEN opp_type = 'ARRAY' THEN json_extract(match2opponents, '$[1]') END AS e2
  FROM fm_opp
),
fm_names AS (
  SELECT *,
    COALESCE(json_type(e1) = 'OBJECT', false) AS e1_obj,
    COALESCE(json_type(e2) = 'OBJECT', false) AS e2_obj,
    CASE WHEN json_type(e1) = 'OBJECT' THEN regexp_replace(replace(COALESCE(
      CASE WHEN json_type(e1, '$.name') = 'VARCHAR' THEN NULLIF(e1->>'$.name', '') END,
      CASE WHEN json_type(e1, '$.pagename') = 'VARCHAR' THEN NULLIF(e1->>'$.pagename', '') END,
      CASE WHEN json_type(e1, '$.id') = 'VARCHAR' THEN NULLIF(e1->>'$.id', '') END), '_', ' '), '^{ws}+|{ws}+$', '', 'g') END AS name_1,
    CASE WHEN json_type(e2) = 'OBJECT' THEN regexp_replace(replace(COALESCE(
      CASE WHEN json_type(e2, '$.name') = 'VARCHAR' THEN NULLIF(e2->>'$.name', '') END,
      CASE WHEN json_type(e2, '$.pagename') = 'VARCHAR' THEN NULLIF(e2->>'$.pagename', '') END,
      CASE WHEN json_type(e2, '$.id') = 'VARCHAR' THEN NULLIF(e2->>'$.id', '') END), '_', ' '), '^{ws}+|{ws}+$', '', 'g') END AS name_2,
    CASE WHEN json_type(e1) = 'OBJECT' THEN json_extract(e1, '$.score') END AS s1,
    CASE WHEN json_type(e2) = 'OBJECT' THEN json_extract(e2, '$.score') END AS s2
  FROM fm_entries
),
fm_numbers AS (
  SELECT *,
    CASE json_type(s1) WHEN 'BOOLEAN' THEN CASE WHEN s1::VARCHAR = 'true' THEN 1 ELSE 0 END
      WHEN 'UBIGINT' THEN TRY_CAST(trunc(s1::DOUBLE) AS INT) WHEN 'BIGINT' THEN TRY_CAST(trunc(s1::DOUBLE) AS INT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(s1::DOUBLE) AS INT)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(s1->>'$', '-?[0-9]+') THEN TRY_CAST(s1->>'$' AS INT) END END AS sc1,
    CASE json_type(s2) WHEN 'BOOLEAN' THEN CASE WHEN s2::VARCHAR = 'true' THEN 1 ELSE 0 END
      WHEN 'UBIGINT' THEN TRY_CAST(trunc(s2::DOUBLE) AS INT) WHEN 'BIGINT' THEN TRY_CAST(trunc(s2::DOUBLE) AS INT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(s2::DOUBLE) AS INT)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(s2->>'$', '-?[0-9]+') THEN TRY_CAST(s2->>'$' AS INT) END END AS sc2,
    CASE WHEN bo_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(bestof::DOUBLE) AS INT)
         WHEN bo_type = 'VARCHAR' AND regexp_full_match(regexp_replace(bestof::JSON->>'$', '^{ws}+|{ws}+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(bestof::JSON->>'$', '^{ws}+|{ws}+$', '', 'g') AS INT) END AS best_of
  FROM fm_names
),
normalized_matches AS (
  SELECT f.src_seq, regexp_replace(COALESCE(f.match2id, ''), '^{ws}+|{ws}+$', '', 'g') AS match2id, f.game_id, f.game_order,
    CASE
      WHEN regexp_replace(COALESCE(f.match2id, ''), '^{ws}+|{ws}+$', '', 'g') = '' THEN 'missing_id'
      WHEN f.series_ts IS NULL THEN 'bad_date'
      WHEN pb.tournament_id IS NULL THEN 'unknown_tournament'
      WHEN f.opp_type IS DISTINCT FROM 'ARRAY' OR f.opp_count < 2 THEN 'bad_opponents'
      WHEN (COALESCE(f.name_1 <> '', false) AND t1.team_id IS NULL) OR (COALESCE(f.name_2 <> '', false) AND t2.team_id IS NULL) THEN 'unknown_team'
      WHEN NOT (COALESCE(f.name_1 <> '', false) AND COALESCE(f.name_2 <> '', false) AND f.e1_obj AND f.e2_obj) THEN 'bad_opponents'
      WHEN f.best_of IS NULL THEN 'bad_best_of'
    END AS reject_reason,
    pb.tournament_id, pb.matched_by, pb.candidate_rank, f.series_ts AS series_date,
    t1.team_id AS team1_id, t2.team_id AS team2_id,
    COALESCE(f.sc1, 0) AS team1_series_score, COALESCE(f.sc2, 0) AS team2_series_score,
    CASE regexp_replace(COALESCE(f.winner, ''), '^{ws}+|{ws}+$', '', 'g') WHEN '1' THEN t1.team_id WHEN '2' THEN t2.team_id END AS series_winner_team_id,
    f.best_of,
    COALESCE(regexp_replace(f.walkover, '^{ws}+|{ws}+$', '', 'g') IN ('1', '2'), false) AS is_forfeit,
    f.tier
  FROM fm_numbers f
  LEFT JOIN probe_best pb ON pb.game_id = f.game_id AND pb.label = f.label AND pb.series_day = f.series_day
  LEFT JOIN teams t1 ON t1.game_id = f.game_id AND t1.team_name = f.name_1
  LEFT JOIN teams t2 ON t2.game_id = f.game_id AND t2.team_name = f.name_2
),
match_series AS (
  SELECT match2id AS series_lp_matchid, tournament_id, game_id, series_date, team1_id, team2_id,
    team1_series_score, team2_series_score, series_winner_team_id, best_of, is_forfeit, tier
  FROM (
    SELECT *, row_number() OVER (PARTITION BY match2id ORDER BY game_order DESC, src_seq) AS rn
    FROM normalized_matches WHERE reject_reason IS NULL
  ) WHERE rn = 1
)
