-- Each valid request answered from its arm's live list, ranked.
WITH assigned AS ({{arm_assignment}}),
reqs AS (SELECT DISTINCT ON (request_id) * FROM rec_requests WHERE user_id IS NOT NULL ORDER BY request_id),
answered AS (
  SELECT r.request_id, a.product, p.source, decode(s.member) AS candidate_id, s.score
  FROM reqs r JOIN assigned a ON a.experiment = r.experiment AND a.user_id = r.user_id
  JOIN product_config p ON p.product = a.product
  JOIN serving_state s ON s.key = regexp_replace(p.key_template, '[^_]*$', '') || r.seed_id
  WHERE s.expires_at IS NULL OR s.expires_at > epoch(r.requested_at)
)
SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, candidate_id) AS INTEGER) AS rank
FROM answered
