-- Walks each extract's pages one by one, in order of offset.
WITH RECURSIVE parsed AS (
  SELECT extract_id, page_offset, any_value(endpoint) AS endpoint, any_value(wiki) AS wiki, any_value(page_limit) AS page_limit,
    any_value(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'ARRAY' THEN json_extract(body, '$.result') END) AS result
  FROM landed_pages GROUP BY extract_id, page_offset
),
ended AS (
  SELECT extract_id, max(fetched_at) AS at, any_value(endpoint) AS endpoint, any_value(wiki) AS wiki FROM landed_pages GROUP BY extract_id
),
walk(extract_id, next_offset, kept, complete) AS (
  SELECT extract_id, 0::BIGINT, NULL::BIGINT, false FROM ended
  UNION ALL
  SELECT w.extract_id,
    CASE WHEN p.result IS NOT NULL AND json_array_length(p.result) >= p.page_limit THEN w.next_offset + p.page_limit END,
    CASE WHEN p.result IS NOT NULL THEN w.next_offset END,
    COALESCE(json_array_length(p.result) < p.page_limit, false)
  FROM walk w LEFT JOIN parsed p ON p.extract_id = w.extract_id AND p.page_offset = w.next_offset
  WHERE w.next_offset IS NOT NULL
),
extracts AS (
  SELECT e.*, g.game_id, bool_or(w.complete) AS complete FROM ended e JOIN walk w USING (extract_id) JOIN game_config g ON g.wiki = e.wiki
  GROUP BY ALL
),
records AS (
  SELECT p.extract_id, p.page_offset + i AS src_seq, json_extract(p.result, '$[' || i || ']') AS r
  FROM parsed p JOIN walk w ON w.extract_id = p.extract_id AND w.kept = p.page_offset, unnest(range(json_array_length(p.result)::BIGINT)) u(i)
),
fields AS (
  SELECT extract_id, src_seq,
    CASE WHEN json_type(r, '$.name') = 'VARCHAR' THEN r->>'$.name' END AS name, CASE WHEN json_type(r, '$.pagename') = 'VARCHAR' THEN r->>'$.pagename' END AS pagename,
    CASE WHEN json_type(r, '$.status') = 'VARCHAR' THEN r->>'$.status' END AS status, CASE WHEN json_type(r, '$.region') = 'VARCHAR' THEN r->>'$.region' END AS region,
    CASE WHEN json_type(r, '$.id') = 'VARCHAR' THEN r->>'$.id' END AS id
  FROM records
),
team_rows AS (
  SELECT COALESCE(NULLIF(f.name, ''), NULLIF(f.pagename, '')) AS team_name, e.game_id,
    arg_max(f.region, CASE WHEN f.region IS NOT NULL THEN row(e.at, e.extract_id, f.src_seq) END) AS region
  FROM fields f JOIN extracts e USING (extract_id) WHERE e.endpoint = 'team' AND f.status = 'active' GROUP BY ALL
),
squads AS (
  SELECT regexp_replace(replace(f.pagename, '_', ' '), '^{ws}+|{ws}+$', '', 'g') AS team_name, e.game_id, NULLIF(f.id, '') AS id,
    row(e.at, e.extract_id) = (SELECT max(row(x.at, x.extract_id)) FROM extracts x WHERE x.game_id = e.game_id AND x.endpoint = 'squadplayer' AND x.complete) AS latest
  FROM fields f JOIN extracts e USING (extract_id) WHERE e.endpoint = 'squadplayer' AND e.complete AND f.status = 'active'
),
named AS (
  SELECT team_name, game_id FROM team_rows WHERE team_name IS NOT NULL UNION SELECT team_name, game_id FROM squads WHERE team_name <> ''
)
SELECT ('0x' || substr(md5(n.team_name || chr(31) || n.game_id), 1, 15))::BIGINT AS team_id, n.team_name, n.game_id, t.region,
  COALESCE((SELECT list_sort(list(DISTINCT s.id)) FROM squads s WHERE s.team_name = n.team_name AND s.game_id = n.game_id AND s.latest AND s.id IS NOT NULL), []) AS players
FROM named n LEFT JOIN team_rows t ON t.team_name = n.team_name AND t.game_id = n.game_id
