-- Catalog ids of each valid product's class without a served pair, with the reason.
WITH pairs AS ({{blended_pairs}}),
per_seed AS (SELECT product, seed_id, count(*) FILTER (WHERE score > 0) AS pos FROM pairs GROUP BY ALL),
products AS (SELECT DISTINCT s.product, p.entity_class FROM ({{valid_strategy}}) s JOIN product_config p USING (product))
SELECT p.product, c.line AS seed_id, CASE WHEN x.seed_id IS NULL THEN 'no_entries' ELSE 'not_positive' END AS reason
FROM products p JOIN (SELECT DISTINCT entity_class, line FROM catalog_lines WHERE line <> '') c USING (entity_class)
LEFT JOIN per_seed x ON x.product = p.product AND x.seed_id = c.line
WHERE coalesce(x.pos, 0) = 0
