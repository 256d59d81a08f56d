-- Per experiment, day and arm: requests, served requests and the configured split.
WITH arms AS ({{valid_arms}}), answered AS (SELECT DISTINCT request_id FROM ({{request_lists}})),
reqs AS (
  SELECT r.request_id, r.experiment, CAST(make_timestamp(epoch_us(r.requested_at)) AS DATE) AS day, a.arm_order,
         r.request_id IN (SELECT request_id FROM answered) AS hit
  FROM (SELECT DISTINCT ON (request_id) * FROM rec_requests ORDER BY request_id) r
  JOIN ({{arm_assignment}}) a ON a.experiment = r.experiment AND a.user_id = r.user_id
), counts AS (
  SELECT d.experiment, d.day, a.arm_order, a.product, a.rate, a.total, count(r.request_id) AS requests,
         count(*) FILTER (WHERE r.hit) AS served
  FROM (SELECT DISTINCT experiment, day FROM reqs) d JOIN arms a USING (experiment)
  LEFT JOIN reqs r ON r.experiment = d.experiment AND r.day = d.day AND r.arm_order = a.arm_order GROUP BY ALL
), totals AS (SELECT *, sum(served) OVER (PARTITION BY experiment, day) AS s FROM counts)
SELECT experiment, day, arm_order, product, requests, served, CASE WHEN s > 0 THEN served / s END AS served_share,
       rate / total AS configured_share,
       sum(CASE WHEN s > 0 AND rate > 0 THEN pow(served - s * rate / total, 2) / (s * rate / total) END)
         OVER (PARTITION BY experiment, day) AS chi_square
FROM totals
