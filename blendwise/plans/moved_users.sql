-- Users whose arm changes under the new rates (similar_song 70/30,
-- song_page_v3 50/30/20, album_page 100).
WITH old AS ({{arm_assignment}}),
new_rates AS (SELECT * FROM (VALUES ('similar_song', 0, 70), ('similar_song', 1, 30), ('song_page_v3', 0, 50),
                                    ('song_page_v3', 1, 30), ('song_page_v3', 2, 20), ('album_page', 0, 100))
              AS t(experiment, arm_order, rate)),
ranged AS (SELECT *, sum(rate) OVER (PARTITION BY experiment) AS total,
                  sum(rate) OVER (PARTITION BY experiment ORDER BY arm_order) - rate AS lo FROM new_rates),
moved AS (
  SELECT o.experiment, o.user_id, o.arm_order AS old_arm, r.arm_order AS new_arm
  FROM old o JOIN ranged r ON r.experiment = o.experiment
   AND CAST(('0x' || substr(md5(o.experiment || ':' || CAST(o.user_id AS VARCHAR)), 1, 8)) AS BIGINT) % r.total
       BETWEEN r.lo AND r.lo + r.rate - 1
)
SELECT * FROM moved WHERE old_arm <> new_arm
