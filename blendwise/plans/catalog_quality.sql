-- Per class: lines, distinct ids, repeated, empty and padded lines, and padded
-- ids whose trimmed form is also a line of the class.
WITH per_line AS (
  SELECT entity_class, line, count(*) AS n FROM catalog_lines GROUP BY ALL
), padded AS (
  SELECT entity_class, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS clean FROM per_line
  WHERE line <> '' AND (left(line, 1) IN (' ', chr(9), chr(13), chr(10))
                        OR right(line, 1) IN (' ', chr(9), chr(13), chr(10)))
)
SELECT p.entity_class, sum(n) AS lines, count(*) FILTER (WHERE line <> '') AS distinct_ids,
       sum(n) - count(*) AS repeated_lines,
       coalesce(sum(n) FILTER (WHERE line = ''), 0) AS empty_lines,
       coalesce(sum(n) FILTER (WHERE line IN (SELECT line FROM padded x WHERE x.entity_class = p.entity_class)), 0)
         AS padded_lines,
       (SELECT count(*) FROM padded x WHERE x.entity_class = p.entity_class
          AND x.clean IN (SELECT line FROM per_line y WHERE y.entity_class = x.entity_class)) AS ids_also_clean
FROM per_line p GROUP BY p.entity_class
