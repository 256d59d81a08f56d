-- Per model (longest zset prefix; null when none): size and defects of the dump.
WITH prefixes AS (
  SELECT model_id, regexp_extract(key_template, '^(.*)(songid|albumid|singerid)$', 1) AS prefix,
         regexp_extract(key_template, '(song|album|singer)id$', 1) AS entity_class
  FROM model_registry WHERE struct = 'zset' AND regexp_matches(key_template, '(songid|albumid|singerid)$')
), keys AS (SELECT DISTINCT key FROM score_entries),
attributed AS (
  SELECT k.key, p.model_id, p.entity_class, substr(k.key, length(p.prefix) + 1) AS seed_id,
         row_number() OVER (PARTITION BY k.key ORDER BY length(p.prefix) DESC NULLS LAST, p.model_id) AS rn
  FROM keys k LEFT JOIN prefixes p ON starts_with(k.key, p.prefix) AND length(k.key) > length(p.prefix)
), km AS (SELECT * FROM attributed WHERE rn = 1),
rows AS (SELECT e.*, km.model_id, km.entity_class, km.seed_id FROM score_entries e JOIN km USING (key)),
per_key AS (
  SELECT model_id, entity_class, seed_id, key, count(*) AS n, count(DISTINCT (member, score)) AS d,
         count(DISTINCT member) AS members
  FROM rows GROUP BY ALL
)
SELECT r.model_id, count(*) AS entries,
       count(*) - (SELECT sum(d) FROM per_key p WHERE p.model_id IS NOT DISTINCT FROM r.model_id) AS repeated,
       count(DISTINCT r.key) AS keys,
       count(*) FILTER (WHERE r.score IS NULL) AS null_scores,
       count(*) FILTER (WHERE isnan(r.score)) AS nan_scores,
       count(*) FILTER (WHERE r.score = 0) AS zero_scores,
       count(*) FILTER (WHERE r.score < 0) AS negative_scores,
       CASE WHEN r.model_id IS NOT NULL THEN
         (SELECT count(*) FROM per_key p WHERE p.model_id = r.model_id AND NOT EXISTS (
            SELECT 1 FROM catalog_lines c WHERE c.entity_class = p.entity_class AND c.line = p.seed_id AND c.line <> ''))
       END AS seeds_outside_catalog,
       (SELECT max(members) FROM per_key p WHERE p.model_id IS NOT DISTINCT FROM r.model_id) AS max_list
FROM rows r GROUP BY r.model_id
