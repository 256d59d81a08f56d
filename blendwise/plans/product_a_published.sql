-- Live contents after publishing only sim_song_a's snapshot.
WITH pairs AS (SELECT * FROM ({{blended_pairs}}) WHERE product = 'sim_song_a'),
served AS (
  SELECT key, candidate_id AS member, score, CAST(1795910400 + 2592000 AS BIGINT) AS expires_at FROM (
    SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY score DESC, candidate_id) AS rank
    FROM pairs WHERE score > 0) WHERE rank <= 200
), merged AS (
  SELECT key, decode(member) AS member, score, expires_at FROM serving_state WHERE key NOT IN (SELECT key FROM pairs)
  UNION ALL SELECT * FROM served
)
SELECT * FROM merged WHERE expires_at IS NULL OR expires_at > 1795910400
