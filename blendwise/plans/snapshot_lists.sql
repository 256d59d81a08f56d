-- Every valid product's snapshot as one ordered list per seed.
SELECT product, DATE '2026-11-29' AS run_date, seed_id, key,
       list({'candidate_id': candidate_id, 'score': score} ORDER BY score DESC, candidate_id) AS items
FROM ({{blended_pairs}}) GROUP BY product, seed_id, key
