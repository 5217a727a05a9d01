SELECT src_seq, regexp_replace(replace(COALESCE(NULLIF(newteam, ''), NULLIF(pagename, '')), '_', ' '), '^{ws}+|{ws}+$', '', 'g') AS team_name
FROM raw_squad
