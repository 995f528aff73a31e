"""Jobs: each reads the raw tables from a folder and returns one result DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet dataset per raw
table (review_records, catalogue_records, export_lines, bulk_lines, pivot_sheet,
search_requests). Modules that state a job's result independently also carry DuckDB SQL over
the same raw tables; the tests compare the two.
"""
