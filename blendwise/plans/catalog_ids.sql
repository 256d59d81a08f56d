-- Distinct non-empty catalog ids per class, exactly as stored.
SELECT DISTINCT entity_class, line AS entity_id FROM catalog_lines WHERE line <> ''
