-- uses: normalize_column_names
SELECT * FROM normalize_column_names WHERE obs_value <> ''
