-- Per model, keys and entries of the previous and the current dump.
WITH prefixes AS (
  SELECT model_id, regexp_extract(key_template, '^(.*)(songid|albumid|singerid)$', 1) AS prefix
  FROM model_registry WHERE struct = 'zset' AND regexp_matches(key_template, '(songid|albumid|singerid)$')
), old AS (
  SELECT key, count(*) AS n, list_sort(list((member, score))) AS items
  FROM (SELECT DISTINCT key, member, score FROM score_entries_previous) GROUP BY key
), new AS (
  SELECT key, count(*) AS n, list_sort(list((member, score))) AS items
  FROM (SELECT DISTINCT key, member, score FROM score_entries) GROUP BY key
), keys AS (
  SELECT key, old.n AS old_n, new.n AS new_n, old.items IS NOT DISTINCT FROM new.items AS same
  FROM old FULL JOIN new USING (key)
), owned AS (
  SELECT k.*, (SELECT arg_max(p.model_id, length(p.prefix)) FROM prefixes p
               WHERE starts_with(k.key, p.prefix) AND length(k.key) > length(p.prefix)) AS model_id
  FROM keys k
)
SELECT model_id, count(old_n) AS keys_before, count(new_n) AS keys_after,
       count(*) FILTER (WHERE old_n IS NULL) AS added, count(*) FILTER (WHERE new_n IS NULL) AS removed,
       count(*) FILTER (WHERE old_n > 0 AND new_n > 0 AND NOT same) AS changed, count(*) FILTER (WHERE same) AS unchanged,
       CAST(coalesce(sum(old_n), 0) AS BIGINT) AS entries_before, CAST(coalesce(sum(new_n), 0) AS BIGINT) AS entries_after
FROM owned GROUP BY model_id
