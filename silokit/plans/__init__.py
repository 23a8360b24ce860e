"""Jobs and reports: each function takes (spark, tables_folder) and returns a DataFrame."""
