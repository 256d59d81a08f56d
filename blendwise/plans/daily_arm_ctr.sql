-- Daily views, clicks and ctr per valid arm.
WITH e AS ({{clean_feedback}}), arms AS ({{valid_arms}}),
daily AS (
  SELECT source, CAST(timezone('UTC', event_ts) AS DATE) AS day,
         count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'click') AS clicks
  FROM e GROUP BY ALL
)
SELECT a.experiment, a.arm_order, d.day, a.product, d.views, d.clicks,
       CASE WHEN d.views > 0 THEN d.clicks / d.views END AS ctr
FROM arms a JOIN product_config p ON p.product = a.product JOIN daily d ON d.source = p.source
WHERE d.views + d.clicks > 0
