SELECT src_seq,
  CASE regexp_replace(winner, '^{ws}+|{ws}+$', '', 'g') WHEN '1' THEN 1 WHEN '2' THEN 2 END AS winner_side,
  COALESCE(regexp_replace(walkover, '^{ws}+|{ws}+$', '', 'g') IN ('1', '2'), false) AS is_forfeit
FROM raw_matches
