-- Per valid arm: views, clicks, users, ctr and proposed rate from feedback.
WITH e AS ({{clean_feedback}}),
arms AS (SELECT experiment, arm_order, product FROM ({{valid_arms}})),
per_source AS (
  SELECT source, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(DISTINCT user_id) FILTER (WHERE event_type IN ('view', 'click')) AS users
  FROM e GROUP BY source
), per_arm AS (
  SELECT a.experiment, a.arm_order, a.product, coalesce(views, 0) AS views, coalesce(clicks, 0) AS clicks,
         coalesce(users, 0) AS users
  FROM arms a JOIN product_config p ON p.product = a.product LEFT JOIN per_source s ON s.source = p.source
)
SELECT *, CASE WHEN views > 0 THEN clicks / views END AS ctr,
       100.0 * ((clicks + 1) / (views + 2)) / sum((clicks + 1) / (views + 2)) OVER (PARTITION BY experiment)
         AS proposed_rate
FROM per_arm
