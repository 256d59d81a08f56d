-- Every blended pair of every valid product (before the positive filter and
-- the cap), with its output key.
WITH strategy AS ({{valid_strategy}}),
seeds AS (
  SELECT DISTINCT p.product, c.line AS seed_id
  FROM catalog_lines c JOIN product_config p ON p.entity_class = c.entity_class
  WHERE c.line <> '' AND p.product IN (SELECT product FROM strategy)
), entries AS (
  SELECT DISTINCT key, member, score FROM score_entries WHERE score IS NOT NULL AND NOT isnan(score)
), matched AS (
  SELECT s.product, s.weight, s.total_weight, s.output_prefix,
         substr(e.key, length(s.input_prefix) + 1) AS seed_id, decode(e.member) AS candidate_id, e.score
  FROM entries e JOIN strategy s
    ON s.counts AND starts_with(e.key, s.input_prefix) AND length(e.key) > length(s.input_prefix)
)
SELECT m.product, m.seed_id, m.candidate_id, sum(m.weight * m.score) / max(m.total_weight) AS score,
       max(m.output_prefix) || m.seed_id AS key
FROM matched m JOIN seeds USING (product, seed_id)
GROUP BY m.product, m.seed_id, m.candidate_id
