-- Shared pairs between each two counting models of a valid product.
WITH strategy AS ({{valid_strategy}}),
seeds AS (
  SELECT DISTINCT p.product, c.line AS seed_id FROM catalog_lines c
  JOIN product_config p ON p.entity_class = c.entity_class WHERE c.line <> ''
), held AS (
  SELECT DISTINCT s.product, s.model_id, substr(e.key, length(s.input_prefix) + 1) AS seed_id,
         decode(e.member) AS candidate_id
  FROM score_entries e JOIN strategy s
    ON s.counts AND starts_with(e.key, s.input_prefix) AND length(e.key) > length(s.input_prefix)
  WHERE e.score IS NOT NULL AND NOT isnan(e.score)
), kept AS (SELECT h.* FROM held h JOIN seeds USING (product, seed_id)),
models AS (SELECT product, model_id FROM strategy WHERE counts),
sizes AS (SELECT product, model_id, count(*) AS n FROM kept GROUP BY ALL)
SELECT a.product, a.model_id AS m1, b.model_id AS m2, coalesce(sa.n, 0) AS pairs_1, coalesce(sb.n, 0) AS pairs_2,
       (SELECT count(*) FROM kept x JOIN kept y USING (product, seed_id, candidate_id)
         WHERE x.product = a.product AND x.model_id = a.model_id AND y.model_id = b.model_id) AS shared
FROM models a JOIN models b ON a.product = b.product AND a.model_id < b.model_id
LEFT JOIN sizes sa ON sa.product = a.product AND sa.model_id = a.model_id
LEFT JOIN sizes sb ON sb.product = b.product AND sb.model_id = b.model_id
