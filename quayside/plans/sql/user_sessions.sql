WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, coalesce(ts - lag(ts) OVER u > INTERVAL 30 MINUTE, true) AS starts FROM e
      WINDOW u AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, event_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS n FROM
      (SELECT user_id, ts, event_id, event_type, starts AND row_number() OVER (PARTITION BY user_id, ts ORDER BY starts DESC) = 1 AS starts FROM f)),
g AS (SELECT user_id, ts, event_id, event_type, sum(starts) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n
      FROM (SELECT user_id, ts, event_id, event_type, starts::INT AS starts FROM s)),
t AS (SELECT user_id, n, event_type, min((ts, event_id)) AS first_seen FROM g WHERE event_type IS NOT NULL GROUP BY ALL),
l AS (SELECT user_id, n, list(event_type ORDER BY first_seen, event_type) AS steps FROM t GROUP BY ALL)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events, coalesce(any_value(steps), []) AS steps
FROM g LEFT JOIN l USING (user_id, n) GROUP BY user_id, n
