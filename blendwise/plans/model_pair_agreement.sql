-- model_pairs with the Jaccard index.
SELECT *, CASE WHEN pairs_1 + pairs_2 - shared > 0 THEN shared / (pairs_1 + pairs_2 - shared) END AS jaccard
FROM ({{model_pairs}})
