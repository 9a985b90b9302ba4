-- uses: drop_language_columns
SELECT COLUMNS('^([^#]*)') AS '\1' FROM drop_language_columns
