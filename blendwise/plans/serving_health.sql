-- Per product prefix (longest output prefix starting the key; null if none):
-- keys, members, live, expired and never-expiring keys, longest list.
WITH prefixes AS (SELECT product, regexp_replace(key_template, '[^_]*$', '') AS prefix FROM product_config),
per_key AS (SELECT key, count(*) AS members, CASE WHEN count(*) = count(expires_at) THEN max(expires_at) END AS expires_at FROM serving_state GROUP BY key),
matched AS (
  SELECT k.*, p.product, row_number() OVER (PARTITION BY k.key ORDER BY length(p.prefix) DESC, p.product) AS rn
  FROM per_key k LEFT JOIN prefixes p ON starts_with(k.key, p.prefix) AND length(k.key) > length(p.prefix)
)
SELECT product, count(*) AS keys, sum(members) AS members,
       count(*) FILTER (WHERE expires_at > 1795910400) AS live_keys,
       count(*) FILTER (WHERE expires_at <= 1795910400) AS expired_keys,
       count(*) FILTER (WHERE expires_at IS NULL) AS no_expiry_keys, max(members) AS max_members
FROM matched WHERE rn = 1 GROUP BY product
