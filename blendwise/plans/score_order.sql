-- All blended pairs of sim_song_a in ascending score order with the ordinal.
SELECT seed_id, candidate_id, score,
       row_number() OVER (ORDER BY score, seed_id, candidate_id) AS ordinal
FROM ({{blended_pairs}}) WHERE product = 'sim_song_a'
