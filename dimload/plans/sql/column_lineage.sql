WITH RECURSIVE m AS (
  SELECT mapping_id, source_table, source_file, source_column, target_table, target_column,
         CASE WHEN coalesce(transformation_rule, '') <> '' THEN transformation_rule END AS rule,
         coalesce(is_derived, false) AS derived
  FROM column_mappings
), edges AS (
  SELECT d.mapping_id AS down, u.mapping_id AS up
  FROM m d JOIN m u ON u.target_table = d.source_table AND u.target_column = d.source_column
  WHERE coalesce(d.source_table, '') <> '' AND coalesce(d.source_column, '') <> ''
    AND coalesce(u.target_table, '') <> '' AND coalesce(u.target_column, '') <> ''
), walk(start, path, rules, derived, end_id, depth) AS (
  SELECT mapping_id, [mapping_id], [rule], derived, mapping_id, 1 FROM m
  UNION ALL
  SELECT w.start, list_append(w.path, e.up), list_append(w.rules, u.rule), w.derived OR u.derived, e.up, w.depth + 1
  FROM walk w JOIN edges e ON e.down = w.end_id JOIN m u ON u.mapping_id = e.up
  WHERE w.depth < 10 AND NOT list_contains(w.path, e.up)
), marked AS (
  SELECT w.*,
    EXISTS (SELECT 1 FROM edges e WHERE e.down = w.end_id) AS has_up,
    EXISTS (SELECT 1 FROM edges e WHERE e.down = w.end_id AND list_contains(w.path, e.up)) AS loops
  FROM walk w
)
SELECT k.start AS mapping_id, k.path, o.source_table AS origin_table, o.source_file AS origin_file,
       o.source_column AS origin_column,
       list_aggr(list_filter(list_reverse(k.rules), lambda x: x IS NOT NULL), 'string_agg', ' | ') AS rules,
       k.derived AS is_derived, CASE WHEN k.depth = 10 THEN false ELSE k.loops END AS cyclic
FROM marked k JOIN m o ON o.mapping_id = k.end_id
WHERE k.depth = 10 OR NOT k.has_up OR k.loops
