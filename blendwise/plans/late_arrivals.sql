-- Late arrivals per UTC event day.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM feedback_log),
d AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day,
             epoch_us(received_ts) - epoch_us(event_ts) AS delay FROM e)
SELECT day, count(*) AS events, count(*) FILTER (WHERE delay > 3600000000) AS late,
       count(*) FILTER (WHERE delay > 86400000000) AS very_late,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY day
