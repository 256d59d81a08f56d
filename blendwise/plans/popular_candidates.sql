-- Per product, the 20 candidates in the most served lists.
SELECT product, candidate_id, lists, CAST(rank AS INTEGER) AS rank FROM (
  SELECT product, candidate_id, count(*) AS lists,
         row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, candidate_id) AS rank
  FROM ({{served_lists}}) GROUP BY product, candidate_id) WHERE rank <= 20
