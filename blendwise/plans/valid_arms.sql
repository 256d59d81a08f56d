-- Arms of valid experiments with integer rate, rate total and bucket range start.
WITH arms AS (
  SELECT DISTINCT experiment, arm_order, product, CAST(rate AS BIGINT) AS rate FROM experiment_arms
  WHERE experiment NOT IN (
    SELECT experiment FROM experiment_arms
    WHERE product NOT IN (SELECT product FROM ({{valid_strategy}}))
       OR NOT regexp_full_match(rate, '[0-9]+'))
    AND experiment IN (SELECT experiment FROM experiment_arms GROUP BY experiment
                       HAVING sum(TRY_CAST(rate AS BIGINT)) > 0)
)
SELECT *, sum(rate) OVER (PARTITION BY experiment) AS total,
       sum(rate) OVER (PARTITION BY experiment ORDER BY arm_order) - rate AS lo FROM arms
