SELECT * FROM column_mappings
