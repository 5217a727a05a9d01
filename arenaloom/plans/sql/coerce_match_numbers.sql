WITH e AS (
  SELECT src_seq, bestof,
    CASE WHEN json_valid(match2opponents) AND json_type(match2opponents) = 'ARRAY' THEN json_extract(match2opponents, '$[0]') END AS e1,
    CASE WHEN json_valid(match2opponents) AND json_type(match2opponents) = 'ARRAY' THEN json_extract(match2opponents, '$[1]') END AS e2,
    CASE WHEN json_valid(bestof) THEN json_type(bestof) END AS bo_type
  FROM raw_matches
),
s AS (
  SELECT *, CASE WHEN json_type(e1) = 'OBJECT' THEN json_extract(e1, '$.score') END AS s1,
    CASE WHEN json_type(e2) = 'OBJECT' THEN json_extract(e2, '$.score') END AS s2 FROM e
),
n AS (
  SELECT src_seq,
    COALESCE(CASE json_type(s1) WHEN 'BOOLEAN' THEN CASE WHEN s1::VARCHAR = 'true' THEN 1 ELSE 0 END
      WHEN 'UBIGINT' THEN TRY_CAST(trunc(s1::DOUBLE) AS INT) WHEN 'BIGINT' THEN TRY_CAST(trunc(s1::DOUBLE) AS INT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(s1::DOUBLE) AS INT)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(s1->>'$', '-?[0-9]+') THEN TRY_CAST(s1->>'$' AS INT) END END, 0) AS team1_score,
    COALESCE(CASE json_type(s2) WHEN 'BOOLEAN' THEN CASE WHEN s2::VARCHAR = 'true' THEN 1 ELSE 0 END
      WHEN 'UBIGINT' THEN TRY_CAST(trunc(s2::DOUBLE) AS INT) WHEN 'BIGINT' THEN TRY_CAST(trunc(s2::DOUBLE) AS INT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(s2::DOUBLE) AS INT)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(s2->>'$', '-?[0-9]+') THEN TRY_CAST(s2->>'$' AS INT) END END, 0) AS team2_score,
    CASE WHEN bo_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(trunc(bestof::DOUBLE) AS INT)
         WHEN bo_type = 'VARCHAR' AND regexp_full_match(regexp_replace(bestof::JSON->>'$', '^{ws}+|{ws}+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(bestof::JSON->>'$', '^{ws}+|{ws}+$', '', 'g') AS INT) END AS best_of
  FROM s
)
SELECT src_seq, team1_score, team2_score, best_of, best_of IS NOT NULL AS bestof_ok FROM n
