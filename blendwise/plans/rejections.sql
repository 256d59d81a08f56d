-- Every rejected product and experiment with each reason.
WITH w AS (SELECT product, model_id, weight, coalesce(weight, 1.0) AS w FROM strategy_weights),
prod AS (
  SELECT product, 'unknown_class' AS reason FROM product_config WHERE entity_class NOT IN ('song', 'album', 'singer')
  UNION SELECT w.product, 'unknown_model' FROM w LEFT JOIN model_registry m USING (model_id) WHERE m.model_id IS NULL
  UNION SELECT product, 'negative_weight' FROM w WHERE weight < 0
  UNION SELECT p.product, 'zero_total_weight' FROM product_config p
        LEFT JOIN (SELECT product, sum(w) AS t FROM w GROUP BY product) x USING (product) WHERE coalesce(x.t, 0) <= 0
  UNION SELECT w.product, 'not_zset' FROM w JOIN model_registry m USING (model_id) WHERE w.w > 0 AND m.struct <> 'zset'
  UNION SELECT p.product, 'source_clash' FROM product_config p JOIN model_registry m ON p.source = TRY_CAST(m.source AS INTEGER)
), prod_known AS (SELECT * FROM prod WHERE product IN (SELECT product FROM product_config)),
arms AS (SELECT DISTINCT * FROM experiment_arms),
exp AS (
  SELECT experiment, 'arm_names_no_product' AS reason FROM arms WHERE product NOT IN (SELECT product FROM product_config)
  UNION SELECT experiment, 'arm_product_invalid' FROM arms WHERE product IN (SELECT product FROM prod_known)
  UNION SELECT experiment, 'bad_rate' FROM arms GROUP BY experiment
        HAVING bool_or(NOT regexp_full_match(rate, '[0-9]+')) OR coalesce(sum(TRY_CAST(rate AS BIGINT)), 0) <= 0
)
SELECT 'product' AS item_type, product AS item_id, reason FROM prod_known
UNION ALL SELECT 'experiment', experiment, reason FROM exp
