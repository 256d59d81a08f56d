-- One row per event id with the event type trimmed and lower-cased.
SELECT DISTINCT ON (event_id) event_id, user_id, source, seed_id, item_id, position,
       lower(trim(event_type, ' ' || chr(9) || chr(13) || chr(10))) AS event_type, event_ts, received_ts
FROM feedback_log ORDER BY event_id
