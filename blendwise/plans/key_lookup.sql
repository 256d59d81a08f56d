-- Live lists of 'rs_simsong_' + each seed requested in similar_song, ascending.
WITH keys AS (SELECT DISTINCT 'rs_simsong_' || seed_id AS key FROM rec_requests WHERE experiment = 'similar_song'),
live AS (SELECT key, decode(member) AS member, score FROM serving_state
         WHERE expires_at IS NULL OR expires_at > 1795910400)
SELECT k.key, coalesce(list({'member': l.member, 'score': l.score} ORDER BY l.score, l.member)
                       FILTER (WHERE l.member IS NOT NULL), []) AS items
FROM keys k LEFT JOIN live l USING (key) GROUP BY k.key
