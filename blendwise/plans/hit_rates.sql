-- Per valid arm: requests, requests with a live list, and the share.
WITH assigned AS ({{arm_assignment}}), arms AS ({{valid_arms}}),
reqs AS (SELECT DISTINCT ON (request_id) * FROM rec_requests WHERE user_id IS NOT NULL ORDER BY request_id),
tagged AS (
  SELECT r.request_id, a.experiment, a.arm_order,
         EXISTS (SELECT 1 FROM serving_state s JOIN product_config p ON p.product = a.product
                 WHERE s.key = regexp_replace(p.key_template, '[^_]*$', '') || r.seed_id
                   AND (s.expires_at IS NULL OR s.expires_at > epoch(r.requested_at))) AS hit
  FROM reqs r JOIN assigned a ON a.experiment = r.experiment AND a.user_id = r.user_id
)
SELECT r.experiment, r.arm_order, r.product, count(t.request_id) AS requests,
       count(t.request_id) FILTER (WHERE t.hit) AS hits,
       CASE WHEN count(t.request_id) > 0 THEN (count(t.request_id) FILTER (WHERE t.hit)) / count(t.request_id) END AS hit_rate
FROM arms r LEFT JOIN tagged t USING (experiment, arm_order) GROUP BY ALL
