-- Per valid product, how its served lists rank the clicked items.
WITH served AS ({{served_lists}}),
products AS (SELECT product, entity_class FROM product_config WHERE product IN (SELECT product FROM ({{valid_strategy}}))),
clicks AS (
  SELECT p.product, e.event_id, s.rank,
         EXISTS (SELECT 1 FROM served x WHERE x.product = p.product AND x.seed_id = e.seed_id) AS covered
  FROM ({{clean_feedback}}) e
  JOIN products p ON EXISTS (SELECT 1 FROM catalog_lines c WHERE c.entity_class = p.entity_class AND c.line = e.seed_id AND c.line <> '')
  LEFT JOIN served s ON s.product = p.product AND s.seed_id = e.seed_id AND s.candidate_id = e.item_id
  WHERE e.event_type = 'click'
)
SELECT p.product, count(event_id) AS clicks, count(*) FILTER (WHERE covered) AS covered_clicks,
       count(*) FILTER (WHERE rank <= 10) AS hits_10, count(rank) AS hits_200,
       CASE WHEN count(event_id) > 0 THEN count(*) FILTER (WHERE rank <= 10) / count(event_id) END AS hit_rate_10,
       CASE WHEN count(event_id) > 0 THEN coalesce(sum(1 / rank), 0) / count(event_id) END AS mrr
FROM products p LEFT JOIN clicks USING (product) GROUP BY p.product
