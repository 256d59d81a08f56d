-- Items that the same users clicked or played, in both directions, with their Jaccard index.
WITH events AS (SELECT DISTINCT event_id, user_id, item_id, lower(trim(event_type)) AS event_type FROM feedback_log),
liked AS (SELECT DISTINCT user_id, item_id FROM events WHERE event_type IN ('click', 'play') AND user_id IS NOT NULL),
users AS (SELECT item_id, count(*) AS n FROM liked GROUP BY item_id),
pairs AS (
  SELECT a.item_id AS seed_id, b.item_id AS candidate_id, count(*) AS shared
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
), scored AS (
  SELECT seed_id, candidate_id, shared, shared / (s.n + c.n - shared) AS score
  FROM pairs JOIN users s ON s.item_id = seed_id JOIN users c ON c.item_id = candidate_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY score DESC, candidate_id) AS INTEGER) AS rank FROM scored
