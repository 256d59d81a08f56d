-- Click-through rate by list position per source.
WITH e AS ({{clean_feedback}})
SELECT source, position, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'click') / count(*) FILTER (WHERE event_type = 'view') AS ctr
FROM e WHERE source IS NOT NULL AND position IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (WHERE event_type = 'view') > 0
