-- Served lists of product sim_song_a.
SELECT * FROM ({{served_lists}}) WHERE product = 'sim_song_a'
