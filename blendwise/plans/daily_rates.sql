-- Each valid arm's rate per day 2026-11-01..2026-11-28: configured share on the
-- first day, then proposed from all events before the day.
WITH e AS ({{clean_feedback}}), arms AS ({{valid_arms}}),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-11-01', DATE '2026-11-29', INTERVAL 1 DAY) t(d)),
grid AS (
  SELECT a.*, p.source, d.day,
         (SELECT count(*) FROM e WHERE e.source = p.source AND e.event_type = 'view'
            AND CAST(timezone('UTC', e.event_ts) AS DATE) < d.day) AS views,
         (SELECT count(*) FROM e WHERE e.source = p.source AND e.event_type = 'click'
            AND CAST(timezone('UTC', e.event_ts) AS DATE) < d.day) AS clicks
  FROM arms a JOIN product_config p USING (product) CROSS JOIN days d
)
SELECT experiment, arm_order, day, product,
       CASE WHEN day = DATE '2026-11-01' THEN 100.0 * rate / total
            ELSE 100.0 * ((clicks + 1) / (views + 2))
                 / sum((clicks + 1) / (views + 2)) OVER (PARTITION BY experiment, day) END AS rate
FROM grid
