-- Per valid product: catalog seeds, blended, served and capped seeds, served pairs.
WITH pairs AS ({{blended_pairs}}),
per_seed AS (SELECT product, seed_id, count(*) FILTER (WHERE score > 0) AS pos FROM pairs GROUP BY ALL),
products AS (SELECT DISTINCT s.product, p.entity_class FROM ({{valid_strategy}}) s JOIN product_config p USING (product)),
catalog AS (SELECT entity_class, count(DISTINCT line) AS n FROM catalog_lines WHERE line <> '' GROUP BY ALL)
SELECT p.product, coalesce(c.n, 0) AS catalog_seeds,
       (SELECT count(*) FROM per_seed x WHERE x.product = p.product) AS blended_seeds,
       (SELECT count(*) FROM per_seed x WHERE x.product = p.product AND pos > 0) AS served_seeds,
       (SELECT coalesce(sum(least(pos, 200)), 0) FROM per_seed x WHERE x.product = p.product) AS served_pairs,
       (SELECT count(*) FROM per_seed x WHERE x.product = p.product AND pos > 200) AS capped_seeds,
       (SELECT sum(least(pos, 200)) / nullif(count(*) FILTER (WHERE pos > 0), 0) FROM per_seed x
         WHERE x.product = p.product) AS mean_length
FROM products p LEFT JOIN catalog c USING (entity_class)
