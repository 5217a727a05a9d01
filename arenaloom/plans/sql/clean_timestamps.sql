WITH {warehouse_tables},
p AS (
  SELECT src_seq, regexp_extract(date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?(Z|[+-][0-9]{2}:[0-9]{2})?)?$',
                   ['y', 'mo', 'd', 'h', 'mi', 's', 'z']) AS p FROM raw_matches
),
t AS (
  SELECT src_seq,
    CASE WHEN p.y <> '' AND p.y <> '0000' AND try_strptime(p.y || '-' || p.mo || '-' || p.d, '%Y-%m-%d') IS NOT NULL
          AND COALESCE(TRY_CAST(NULLIF(p.h, '') AS INT), 0) < 24 AND COALESCE(TRY_CAST(NULLIF(p.mi, '') AS INT), 0) < 60 AND COALESCE(TRY_CAST(NULLIF(p.s, '') AS INT), 0) < 60
         THEN make_timestamp(TRY_CAST(p.y AS INT), TRY_CAST(p.mo AS INT), TRY_CAST(p.d AS INT), COALESCE(TRY_CAST(NULLIF(p.h, '') AS INT), 0), COALESCE(TRY_CAST(NULLIF(p.mi, '') AS INT), 0),
                             COALESCE(TRY_CAST(NULLIF(p.s, '') AS INT), 0)::DOUBLE)
              - to_minutes(CASE WHEN p.z IN ('', 'Z') THEN 0
                                ELSE (CASE WHEN left(p.z, 1) = '-' THEN -1 ELSE 1 END) * (TRY_CAST(substr(p.z, 2, 2) AS INT) * 60 + TRY_CAST(substr(p.z, 5, 2) AS INT)) END)
    END AS series_ts
  FROM p
)
SELECT src_seq, series_ts, series_ts::DATE AS series_day FROM t
