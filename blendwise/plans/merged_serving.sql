-- The whole serving table after replacing every touched key (expired rows kept).
WITH pairs AS ({{blended_pairs}}),
served AS (
  SELECT key, candidate_id AS member, score, CAST(1795910400 + 2592000 AS BIGINT) AS expires_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product, seed_id ORDER BY score DESC, candidate_id) AS rank
    FROM pairs WHERE score > 0) WHERE rank <= 200
)
SELECT key, decode(member) AS member, score, expires_at FROM serving_state WHERE key NOT IN (SELECT key FROM pairs)
UNION ALL SELECT * FROM served
