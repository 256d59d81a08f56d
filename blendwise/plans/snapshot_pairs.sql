-- The sim_song_a snapshot read back as ranked pairs (non-positive included).
SELECT product, seed_id, key, candidate_id, score,
       CAST(row_number() OVER (PARTITION BY product, seed_id ORDER BY score DESC, candidate_id) AS INTEGER) AS rank
FROM ({{blended_pairs}}) WHERE product = 'sim_song_a'
