-- Per user, the best 200 candidates of the lists of the songs clicked or played.
WITH liked AS (
  SELECT DISTINCT user_id, item_id FROM ({{clean_feedback}}) WHERE user_id IS NOT NULL AND event_type IN ('click', 'play')
), merged AS (
  SELECT l.user_id, s.candidate_id, sum(s.score) AS score, count(*) AS lists
  FROM liked l JOIN ({{product_a_lists}}) s ON s.seed_id = l.item_id
  WHERE NOT EXISTS (SELECT 1 FROM liked o WHERE o.user_id = l.user_id AND o.item_id = s.candidate_id) GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id) AS INTEGER) AS rank
FROM merged QUALIFY rank <= 200
