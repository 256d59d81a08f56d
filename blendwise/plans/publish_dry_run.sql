-- Per touched key: members the publish adds, removes and keeps.
WITH pairs AS ({{blended_pairs}}),
touched AS (SELECT DISTINCT product, seed_id, key FROM pairs),
new AS (SELECT key, candidate_id AS member FROM ({{served_lists}})),
old AS (SELECT key, decode(member) AS member FROM serving_state
        WHERE (expires_at IS NULL OR expires_at > 1795910400) AND key IN (SELECT key FROM touched))
SELECT t.product, t.seed_id, t.key,
       CASE WHEN (SELECT count(*) FROM old o WHERE o.key = t.key) = 0 THEN 'new' ELSE 'replace' END AS action,
       (SELECT count(*) FROM new n WHERE n.key = t.key AND n.member NOT IN (SELECT member FROM old o WHERE o.key = t.key)) AS added,
       (SELECT count(*) FROM old o WHERE o.key = t.key AND o.member NOT IN (SELECT member FROM new n WHERE n.key = t.key)) AS removed,
       (SELECT count(*) FROM old o WHERE o.key = t.key AND o.member IN (SELECT member FROM new n WHERE n.key = t.key)) AS kept,
       (SELECT count(*) FROM new n WHERE n.key = t.key) = 0 AS emptied
FROM touched t
