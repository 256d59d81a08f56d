-- Each view with the clicks and plays that belong to it.
WITH e AS ({{clean_feedback}}),
matched AS (
  SELECT a.event_id, a.event_type, a.event_ts, v.event_id AS view_id, v.event_ts AS view_ts,
         row_number() OVER (PARTITION BY a.event_id
                            ORDER BY coalesce(v.user_id = a.user_id, false) DESC, v.event_ts DESC, v.event_id DESC) AS place
  FROM e a JOIN e v ON v.event_type = 'view' AND v.seed_id = a.seed_id AND v.item_id = a.item_id
    AND v.source IS NOT DISTINCT FROM a.source AND coalesce(v.user_id = a.user_id, true)
    AND coalesce(v.position = a.position, true) AND v.event_ts <= a.event_ts
  WHERE a.event_type IN ('click', 'play')
)
SELECT v.event_id, v.source, v.seed_id, v.item_id, count(*) FILTER (WHERE m.event_type = 'click') AS clicks,
       count(*) FILTER (WHERE m.event_type = 'play') AS plays,
       CAST(floor(min(epoch_us(m.event_ts) - epoch_us(m.view_ts)) FILTER (WHERE m.event_type = 'click') / 1000000) AS BIGINT)
         AS first_click_s
FROM e v LEFT JOIN matched m ON m.view_id = v.event_id AND m.place = 1
WHERE v.event_type = 'view' GROUP BY v.event_id, v.source, v.seed_id, v.item_id
