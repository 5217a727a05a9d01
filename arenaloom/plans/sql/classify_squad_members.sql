WITH r AS (
  SELECT src_seq,
    CASE WHEN regexp_replace(COALESCE(role, ''), '^{ws}+|{ws}+$', '', 'g') <> ''
         THEN regexp_replace(role, '^{ws}+|{ws}+$', '', 'g')
         ELSE COALESCE(regexp_replace(COALESCE(NULLIF(map_extract_value(extradata, 'role'), ''), NULLIF(map_extract_value(extradata, 'role2'), '')), '^{ws}+|{ws}+$', '', 'g'), '') END AS role_out,
    lower(regexp_replace(COALESCE(type, ''), '^{ws}+|{ws}+$', '', 'g')) AS typ
  FROM raw_squad
)
SELECT src_seq,
  lower(role_out) IN ('coach', 'head coach', 'assistant coach', 'analyst', 'strategic coach', 'mental coach',
    'performance coach', 'manager', 'team manager', 'general manager', 'esports manager', 'performance manager',
    'ceo', 'founder', 'co-founder', 'chairman', 'owner', 'president', 'streamer', 'content creator',
    'commentator', 'caster', 'cfo', 'coo', 'staff', 'head of esports')
    OR typ IN ('coach', 'analyst', 'manager', 'caster', 'commentator', 'staff') AS is_staff,
  typ = 'substitute' AS is_substitute
FROM r
