-- Per served pair of sim_song_a and counting model: weight, model score, contribution.
WITH strategy AS ({{valid_strategy}}),
served AS (SELECT * FROM ({{served_lists}}) WHERE product = 'sim_song_a'),
scores AS (
  SELECT DISTINCT s.model_id, s.weight, s.total_weight, substr(e.key, length(s.input_prefix) + 1) AS seed_id,
         decode(e.member) AS candidate_id, e.score
  FROM score_entries e JOIN strategy s
    ON s.product = 'sim_song_a' AND s.counts AND starts_with(e.key, s.input_prefix)
   AND length(e.key) > length(s.input_prefix)
  WHERE e.score IS NOT NULL AND NOT isnan(e.score)
)
SELECT v.seed_id, v.candidate_id, x.model_id, x.weight, x.score AS model_score,
       x.weight * x.score / x.total_weight AS contribution
FROM served v JOIN scores x USING (seed_id, candidate_id)
