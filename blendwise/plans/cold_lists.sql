-- Catalog ids without a served list, listed with the seeds whose lists hold them.
WITH served AS ({{served_lists}}),
strategy AS ({{valid_strategy}}),
cold AS (
  SELECT DISTINCT s.product, s.output_prefix, c.line AS seed_id
  FROM strategy s JOIN product_config p USING (product) JOIN catalog_lines c ON c.entity_class = p.entity_class
  WHERE c.line <> '' AND (s.product, c.line) NOT IN (SELECT (product, seed_id) FROM served)
), ranked AS (
  SELECT c.product, c.seed_id, s.seed_id AS candidate_id, s.score, c.output_prefix || c.seed_id AS key,
         row_number() OVER (PARTITION BY c.product, c.seed_id ORDER BY s.score DESC, s.seed_id) AS rank
  FROM cold c JOIN served s ON s.product = c.product AND s.candidate_id = c.seed_id
)
SELECT product, seed_id, candidate_id, score, CAST(rank AS INTEGER) AS rank, key FROM ranked WHERE rank <= 200
