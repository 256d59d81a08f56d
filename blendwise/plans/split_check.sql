-- Assigned users per arm against the configured split, with chi-square.
WITH a AS ({{arm_assignment}}), arms AS ({{valid_arms}}),
counts AS (
  SELECT r.experiment, r.arm_order, r.rate, r.total,
         (SELECT count(*) FROM a WHERE a.experiment = r.experiment AND a.arm_order = r.arm_order) AS users
  FROM arms r
), n AS (SELECT *, sum(users) OVER (PARTITION BY experiment) * rate / total AS expected FROM counts)
SELECT experiment, arm_order, users, expected,
       coalesce(sum(CASE WHEN rate > 0 THEN (users - expected) ^ 2 / expected ELSE 0 END)
                OVER (PARTITION BY experiment), 0) AS chi_square
FROM n
