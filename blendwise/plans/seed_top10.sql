-- Each seed's best 10 served candidates per product.
SELECT product, seed_id, candidate_id, score, rank FROM ({{served_lists}}) WHERE rank <= 10
