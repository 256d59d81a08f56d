-- Live keys the next publish does not touch, with the reason.
WITH pairs AS ({{blended_pairs}}),
valid AS (SELECT DISTINCT s.product, s.output_prefix AS prefix, p.entity_class
          FROM ({{valid_strategy}}) s JOIN product_config p USING (product)),
live AS (
  SELECT key, count(*) AS members, CASE WHEN count(*) = count(expires_at) THEN max(expires_at) END AS expires_at FROM serving_state
  WHERE expires_at IS NULL OR expires_at > 1795910400 GROUP BY key
), stale AS (SELECT * FROM live WHERE key NOT IN (SELECT key FROM pairs)),
matched AS (
  SELECT s.*, v.product, v.entity_class, substr(s.key, length(v.prefix) + 1) AS seed_id,
         row_number() OVER (PARTITION BY s.key ORDER BY length(v.prefix) DESC, v.product) AS rn
  FROM stale s LEFT JOIN valid v ON starts_with(s.key, v.prefix) AND length(s.key) > length(v.prefix)
)
SELECT key, CASE WHEN product IS NULL THEN 'unknown_prefix'
                 WHEN NOT EXISTS (SELECT 1 FROM catalog_lines c WHERE c.entity_class = m.entity_class
                                  AND c.line = m.seed_id AND c.line <> '') THEN 'seed_not_in_catalog'
                 ELSE 'no_blended_pairs' END AS reason, members, expires_at
FROM matched m WHERE rn = 1
