-- The busiest team page (most active squad rows, ties: smallest page) and its active
-- squad without the seven management roles; a NULL role is kept.
WITH page AS (
  SELECT pagename FROM raw_squad WHERE status = 'active'
  GROUP BY pagename ORDER BY count(*) DESC, pagename LIMIT 1
)
SELECT src_seq, id, role, type, joindate FROM raw_squad
WHERE pagename = (SELECT pagename FROM page) AND status = 'active'
  AND (role IS NULL OR role NOT IN ('Coach', 'Analyst', 'Founder, CEO', 'Esports Manager', 'Head of Esports', 'Manager', 'CEO'))
