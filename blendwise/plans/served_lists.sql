-- Served lists of every valid product (DuckDB dialect): weighted blend of the
-- counting models' scores per catalog seed, positive scores only, top 200 per
-- seed by score descending then candidate ascending.
WITH strategy AS ({{valid_strategy}}),
seeds AS (
  SELECT DISTINCT p.product, c.line AS seed_id
  FROM catalog_lines c JOIN (SELECT DISTINCT product FROM strategy) s ON TRUE
  JOIN product_config p ON p.product = s.product AND p.entity_class = c.entity_class
  WHERE c.line <> ''
), entries AS (
  SELECT DISTINCT key, member, score FROM score_entries
  WHERE score IS NOT NULL AND NOT isnan(score)
), matched AS (
  SELECT s.product, s.model_id, s.weight, s.total_weight,
         substr(e.key, length(s.input_prefix) + 1) AS seed_id,
         decode(e.member) AS candidate_id, e.score
  FROM entries e JOIN strategy s
    ON s.counts AND starts_with(e.key, s.input_prefix) AND length(e.key) > length(s.input_prefix)
), blended AS (
  SELECT m.product, m.seed_id, m.candidate_id,
         sum(m.weight * m.score) / max(m.total_weight) AS score
  FROM matched m JOIN seeds USING (product, seed_id)
  GROUP BY m.product, m.seed_id, m.candidate_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product, seed_id
                               ORDER BY score DESC, candidate_id) AS rank
  FROM blended WHERE score > 0
)
SELECT r.product, r.seed_id, r.candidate_id, r.score, CAST(r.rank AS INTEGER) AS rank,
       (SELECT DISTINCT output_prefix FROM strategy s WHERE s.product = r.product) || r.seed_id AS key
FROM ranked r WHERE r.rank <= 200
