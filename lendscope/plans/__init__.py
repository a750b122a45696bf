"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Modules:
    facts       serving queries and dashboard measures over the fact table
    sectors     sector pressure, trends, dimensions and slices
    checks      data-quality checks and diagnostics
    feed        cleaning and feed diagnostics over the raw feed
    daily_run   the whole daily run and its publishing, serving-view and export jobs
    desk        locates, revenue, fee levels, forecasts and what was known when
    views       the four dashboard views, generated from the settings
    incremental merging late feed records into the date-partitioned table

Constants ending in ``_SQL`` state, in DuckDB SQL over the same tables, what
the job beside them returns; the tests compare the two.
"""
