-- Mean top-10 overlap between two arms' served lists over seeds both serve.
WITH top AS (SELECT * FROM ({{served_lists}}) WHERE rank <= 10),
arms AS ({{valid_arms}}),
pairs AS (SELECT a.experiment, a.arm_order AS arm_a, b.arm_order AS arm_b, a.product AS pa, b.product AS pb
          FROM arms a JOIN arms b ON a.experiment = b.experiment AND a.arm_order < b.arm_order
          AND a.product <> b.product),
sizes AS (SELECT product, seed_id, count(*) AS n, min_by(candidate_id, rank) AS top1 FROM top GROUP BY ALL),
per_seed AS (
  SELECT p.experiment, p.arm_a, p.arm_b, x.seed_id, x.n AS na, y.n AS nb, x.top1 = y.top1 AS same1,
         (SELECT count(*) FROM top t JOIN top u USING (seed_id, candidate_id)
           WHERE t.product = p.pa AND u.product = p.pb AND t.seed_id = x.seed_id) AS shared
  FROM pairs p JOIN sizes x ON x.product = p.pa JOIN sizes y ON y.product = p.pb AND y.seed_id = x.seed_id
)
SELECT experiment, arm_a, arm_b, count(*) AS seeds, avg(shared / (na + nb - shared)) AS mean_jaccard,
       count(*) FILTER (WHERE same1) AS top1_same
FROM per_seed GROUP BY ALL HAVING count(*) > 0
