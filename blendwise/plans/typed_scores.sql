-- Typed model scores: each row to the sorted-set model with the longest
-- prefix that starts its key with a non-empty rest; unusable rows left out.
WITH prefixes AS (
  SELECT model_id, regexp_extract(key_template, '^(.*)(songid|albumid|singerid)$', 1) AS prefix
  FROM model_registry WHERE struct = 'zset' AND regexp_matches(key_template, '(songid|albumid|singerid)$')
), matched AS (
  SELECT e.key, e.member, e.score, p.model_id, p.prefix,
         row_number() OVER (PARTITION BY e.key, e.member, e.score ORDER BY length(p.prefix) DESC, p.model_id) AS rn
  FROM (SELECT DISTINCT key, member, score FROM score_entries) e
  JOIN prefixes p ON starts_with(e.key, p.prefix) AND length(e.key) > length(p.prefix)
)
SELECT DISTINCT model_id, substr(key, length(prefix) + 1) AS seed_id, decode(member) AS candidate_id, score
FROM matched WHERE rn = 1 AND score IS NOT NULL AND NOT isnan(score)
