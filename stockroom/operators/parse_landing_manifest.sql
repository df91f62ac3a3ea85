-- Landing listing entries parsed into table, date and snapshot path (DuckDB dialect).
WITH m AS (
    SELECT path, size_bytes,
           regexp_extract(path, '^(landing/([a-z_]+)_(\d{4})-(\d{1,2})-(\d{1,2})\.csv)(/([^/]+))?$',
                          ['snap', 'tbl', 'y', 'm', 'd', 'rest', 'file']) AS g
    FROM landing_files
), p AS (
    SELECT path, size_bytes, g,
           CASE WHEN g.snap <> '' THEN try_strptime(g.y || '-' || g.m || '-' || g.d, '%Y-%m-%d')::DATE END AS dte
    FROM m
)
SELECT path, size_bytes,
       CASE WHEN dte IS NOT NULL THEN g.tbl END AS table_name,
       dte AS batch_date,
       CASE WHEN dte IS NOT NULL THEN g.snap END AS snapshot_path,
       coalesce(dte IS NOT NULL AND starts_with(g.file, '_'), false) AS is_marker
FROM p
