-- Request lists reranked by the product's reranker and the latest affinity.
WITH served AS ({{request_lists}}),
aff AS ({{current_affinity}}),
reqs AS (SELECT DISTINCT ON (request_id) * FROM rec_requests ORDER BY request_id),
scored AS (
  SELECT s.request_id, s.candidate_id, coalesce(f.affinity, 0.0) AS affinity,
         CASE WHEN p.rerank_id = 2 THEN s.score * (1 + coalesce(f.affinity, 0.0)) ELSE s.score END AS rerank_score
  FROM served s JOIN reqs r USING (request_id) JOIN product_config p ON p.product = s.product
  LEFT JOIN aff f ON f.user_id = r.user_id AND f.item_id = s.candidate_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY rerank_score DESC, candidate_id) AS INTEGER) AS rank
FROM scored
