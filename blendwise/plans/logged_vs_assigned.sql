-- Per experiment, hash-assigned arm and logged product: events and users.
WITH e AS ({{clean_feedback}}), arms AS ({{valid_arms}}),
by_source AS (SELECT DISTINCT a.experiment, p.source, p.product FROM arms a JOIN product_config p USING (product)),
tagged AS (
  SELECT e.event_id, e.user_id, b.experiment, b.product AS logged_product,
         CAST(('0x' || substr(md5(b.experiment || ':' || CAST(e.user_id AS VARCHAR)), 1, 8)) AS BIGINT)
           % (SELECT max(total) FROM arms x WHERE x.experiment = b.experiment) AS bucket
  FROM e JOIN by_source b ON b.source = e.source WHERE e.user_id IS NOT NULL
)
SELECT t.experiment, a.arm_order AS assigned_arm, t.logged_product, count(*) AS events,
       count(DISTINCT t.user_id) AS users
FROM tagged t JOIN arms a ON a.experiment = t.experiment AND t.bucket >= a.lo AND t.bucket < a.lo + a.rate
GROUP BY ALL
