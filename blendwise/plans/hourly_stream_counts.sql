-- Hourly views, clicks and users per source of on-time events (delay at most an hour).
WITH e AS ({{clean_feedback}})
SELECT source, timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_ts))) AS window_start,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(DISTINCT user_id) AS users
FROM e WHERE epoch_us(received_ts) - epoch_us(event_ts) <= 3600000000
GROUP BY ALL
