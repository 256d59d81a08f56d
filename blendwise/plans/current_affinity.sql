-- Latest affinity per (user, item); ties by the higher affinity, nulls last.
SELECT user_id, item_id, affinity, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY updated_at DESC, affinity DESC NULLS LAST) AS rn
  FROM user_affinity) WHERE rn = 1
