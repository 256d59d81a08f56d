-- Per valid product: served pairs, self-recommendations, uncataloged candidates.
WITH served AS ({{served_lists}}),
classes AS (SELECT product, entity_class FROM product_config)
SELECT s.product, count(*) AS pairs, count(*) FILTER (WHERE s.candidate_id = s.seed_id) AS self_pairs,
       count(*) FILTER (WHERE c.line IS NULL) AS uncataloged, count(DISTINCT s.candidate_id) AS distinct_candidates
FROM served s JOIN classes k USING (product)
LEFT JOIN (SELECT DISTINCT entity_class, line FROM catalog_lines WHERE line <> '') c
  ON c.entity_class = k.entity_class AND c.line = s.candidate_id
GROUP BY s.product
