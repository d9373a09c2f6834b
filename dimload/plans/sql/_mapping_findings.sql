-- Audit findings of every mapping row; name and type tests on lower-cased text.
WITH m AS (
  SELECT *, lower(source_column) AS sc, lower(data_type) AS dt, lower(transformation_rule) AS r FROM column_mappings
), findings AS (
  SELECT mapping_id, source_table, source_column, target_table, target_column,
    list_filter([
      CASE WHEN coalesce(source_table, '') = '' AND coalesce(source_file, '') = '' THEN 'no_source' END,
      CASE WHEN coalesce(source_column, '') = '' THEN 'no_source_column' END,
      CASE WHEN coalesce(target_table, '') = '' THEN 'no_target_table' END,
      CASE WHEN coalesce(target_column, '') = '' THEN 'no_target_column' END,
      CASE WHEN coalesce(data_type, '') = '' THEN 'no_data_type' END,
      CASE WHEN coalesce(data_type, '') <> '' AND (contains(sc, 'date') OR contains(sc, 'time') OR contains(sc, 'created')
                OR contains(sc, 'modified') OR contains(sc, 'updated')) AND dt NOT IN ('timestamp', 'date') THEN 'temporal_type' END,
      CASE WHEN coalesce(data_type, '') <> '' AND (contains(sc, 'id') OR contains(sc, '_key') OR contains(sc, 'key_'))
                AND dt NOT IN ('integer', 'long', 'string') THEN 'id_type' END,
      CASE WHEN coalesce(data_type, '') <> '' AND (contains(sc, 'amount') OR contains(sc, 'price') OR contains(sc, 'cost')
                OR contains(sc, 'value') OR contains(sc, 'total')) AND dt NOT IN ('double', 'decimal', 'float') THEN 'amount_type' END
    ], lambda x: x IS NOT NULL) AS issues,
    list_filter([
      CASE WHEN regexp_matches(r, 'case\s+when|(substring|datepart|cast|convert|isnull|coalesce)\s*\(') THEN 'complex_rule' END,
      CASE WHEN contains(r, 'newid()') THEN 'fn_newid' END,
      CASE WHEN contains(r, 'getdate()') THEN 'fn_getdate' END,
      CASE WHEN contains(r, 'sysdatetime()') THEN 'fn_sysdatetime' END,
      CASE WHEN contains(r, 'user_name()') THEN 'fn_user_name' END,
      CASE WHEN contains(r, 'suser_name()') THEN 'fn_suser_name' END,
      CASE WHEN lower(target_column) IN ('select', 'from', 'where', 'group', 'order', 'having', 'union', 'join', 'inner',
                'outer', 'left', 'right', 'on', 'as', 'distinct', 'all', 'and', 'or', 'not', 'in', 'exists', 'between',
                'like', 'is', 'null', 'true', 'false', 'case', 'when', 'then', 'else', 'end') THEN 'reserved_name' END,
      CASE WHEN regexp_matches(target_column, '[^A-Za-z0-9_]') THEN 'special_chars' END,
      CASE WHEN length(target_column) > 100 THEN 'long_name' END,
      CASE WHEN is_derived AND coalesce(transformation_rule, '') = '' THEN 'derived_without_rule' END
    ], lambda x: x IS NOT NULL) AS warnings
  FROM m
), audited AS (
  SELECT *, len(issues) > 0 OR len(warnings) > 2 AS requires_review FROM findings
)
