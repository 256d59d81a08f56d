-- Users of valid experiments assigned to arms by the md5 bucket.
WITH ranged AS ({{valid_arms}}),
users AS (
  SELECT DISTINCT r.experiment, r.user_id FROM rec_requests r
  WHERE r.user_id IS NOT NULL AND r.experiment IN (SELECT experiment FROM ranged)
), bucketed AS (
  SELECT u.experiment, u.user_id,
         CAST(CAST(('0x' || substr(md5(u.experiment || ':' || CAST(u.user_id AS VARCHAR)), 1, 8)) AS BIGINT)
              % (SELECT max(total) FROM ranged x WHERE x.experiment = u.experiment) AS INTEGER) AS bucket
  FROM users u
)
SELECT b.experiment, b.user_id, b.bucket, r.arm_order, r.product
FROM bucketed b JOIN ranged r ON r.experiment = b.experiment AND b.bucket >= r.lo AND b.bucket < r.lo + r.rate
