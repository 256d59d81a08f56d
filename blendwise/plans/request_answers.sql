-- End-to-end answers: reranked request lists cut to the top 20.
WITH rr AS ({{reranked_lists}}), served AS ({{request_lists}}),
reqs AS (SELECT DISTINCT ON (request_id) * FROM rec_requests ORDER BY request_id)
SELECT rr.request_id, q.experiment, q.user_id, s.product, s.source, rr.candidate_id, rr.rerank_score, rr.rank
FROM rr JOIN served s USING (request_id, candidate_id) JOIN reqs q USING (request_id)
WHERE rr.rank <= 20
