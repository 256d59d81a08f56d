-- Per valid arm, its click-through rate and the distance to the control arm's.
WITH arms AS (SELECT a.experiment, a.arm_order, a.product, p.source FROM ({{valid_arms}}) a JOIN product_config p USING (product)),
users AS (
  SELECT source, user_id, count(*) FILTER (WHERE event_type = 'view') AS v, count(*) FILTER (WHERE event_type = 'click') AS c
  FROM ({{clean_feedback}}) WHERE user_id IS NOT NULL AND event_type IN ('view', 'click') GROUP BY source, user_id
), sums AS (
  SELECT source, count(*) AS n, sum(v) AS v, CASE WHEN sum(v) > 0 THEN sum(c) / sum(v) END AS ctr FROM users GROUP BY source
), spread AS (
  SELECT s.source, any_value(s.n) AS n, any_value(s.ctr) AS ctr,
         CASE WHEN any_value(s.n) > 1 AND any_value(s.v) > 0 THEN any_value(s.n) / (any_value(s.n) - 1)
              * sum((u.c - s.ctr * u.v) * (u.c - s.ctr * u.v)) / (any_value(s.v) * any_value(s.v)) END AS variance
  FROM sums s JOIN users u ON u.source = s.source GROUP BY s.source
), per_arm AS (
  SELECT a.experiment, a.arm_order, a.product, coalesce(n, 0) AS users, ctr, variance FROM arms a LEFT JOIN spread USING (source)
), control AS (
  SELECT * FROM per_arm QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY arm_order) = 1
)
SELECT a.*, CASE WHEN a.arm_order <> c.arm_order THEN a.ctr - c.ctr END AS lift,
       CASE WHEN a.arm_order <> c.arm_order THEN a.ctr - c.ctr - 1.96 * sqrt(a.variance + c.variance) END AS ci_low,
       CASE WHEN a.arm_order <> c.arm_order THEN a.ctr - c.ctr + 1.96 * sqrt(a.variance + c.variance) END AS ci_high
FROM per_arm a JOIN control c USING (experiment)
