-- Lists a blend fetches from the store: counting models' keys for catalog seeds.
WITH strategy AS ({{valid_strategy}}),
terms AS (SELECT DISTINCT s.model_id, s.input_prefix, p.entity_class FROM strategy s
          JOIN product_config p USING (product) WHERE s.counts),
keys AS (SELECT DISTINCT t.model_id, c.line AS seed_id, t.input_prefix || c.line AS key
         FROM terms t JOIN catalog_lines c ON c.entity_class = t.entity_class WHERE c.line <> '')
SELECT DISTINCT k.model_id, k.seed_id, decode(e.member) AS candidate_id, e.score
FROM keys k JOIN score_entries e USING (key)
