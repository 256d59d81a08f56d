-- Resolved strategy of every valid product (DuckDB dialect): per (product,
-- model) the summed weight, the product's total weight, whether the model
-- counts, and the input and output key prefixes.
WITH w AS (
  SELECT product, model_id, coalesce(weight, 1.0) AS weight FROM strategy_weights
), rejected AS (
  SELECT product FROM product_config WHERE entity_class NOT IN ('song', 'album', 'singer')
  UNION SELECT w.product FROM w LEFT JOIN model_registry m USING (model_id) WHERE m.model_id IS NULL
  UNION SELECT product FROM w WHERE weight < 0
  UNION SELECT p.product FROM product_config p
        LEFT JOIN (SELECT product, sum(weight) AS t FROM w GROUP BY product) x USING (product)
        WHERE coalesce(x.t, 0) <= 0
  UNION SELECT w.product FROM w JOIN model_registry m USING (model_id)
        WHERE w.weight > 0 AND m.struct <> 'zset'
  UNION SELECT p.product FROM product_config p
        JOIN model_registry m ON p.source = TRY_CAST(m.source AS INTEGER)
), valid AS (
  SELECT * FROM product_config WHERE product NOT IN (SELECT product FROM rejected)
), per_model AS (
  SELECT w.product, w.model_id, sum(w.weight) AS weight FROM w JOIN valid USING (product)
  GROUP BY w.product, w.model_id
), totals AS (
  SELECT product, sum(weight) AS total_weight FROM w JOIN valid USING (product) GROUP BY product
)
SELECT pm.product, pm.model_id, pm.weight, t.total_weight,
       (pm.weight > 0 AND m.struct = 'zset'
        AND suffix(m.key_template, v.entity_class || 'id')) AS counts,
       CASE WHEN pm.weight > 0 AND m.struct = 'zset' AND suffix(m.key_template, v.entity_class || 'id')
            THEN left(m.key_template, length(m.key_template) - length(v.entity_class) - 2) END
         AS input_prefix,
       regexp_replace(v.key_template, '[^_]*$', '') AS output_prefix
FROM per_model pm JOIN totals t USING (product) JOIN valid v USING (product)
JOIN model_registry m ON m.model_id = pm.model_id
