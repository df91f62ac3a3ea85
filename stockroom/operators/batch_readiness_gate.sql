-- Readiness of each daily batch from the landing listing (DuckDB dialect).
WITH m AS (
    SELECT path, size_bytes,
           regexp_extract(path, '^(landing/([a-z_]+)_(\d{4})-(\d{1,2})-(\d{1,2})\.csv)(/([^/]+))?$',
                          ['snap', 'tbl', 'y', 'm', 'd', 'rest', 'file']) AS g
    FROM landing_files
), p AS (
    SELECT size_bytes, g.tbl AS tbl, g.file AS file,
           CASE WHEN g.snap <> '' THEN try_strptime(g.y || '-' || g.m || '-' || g.d, '%Y-%m-%d')::DATE END AS d
    FROM m
), s AS (
    SELECT d, list_distinct(list(tbl) FILTER (WHERE size_bytes > 0 AND NOT starts_with(file, '_'))) AS present
    FROM p WHERE d IS NOT NULL GROUP BY d
)
SELECT d AS batch_date,
       len(list_filter(['calendar', 'inventory', 'product', 'sales', 'store'], lambda x: NOT list_contains(present, x))) = 0 AS is_ready,
       list_sort(list_filter(['calendar', 'inventory', 'product', 'sales', 'store'], lambda x: NOT list_contains(present, x))) AS missing,
       list_sort(list_filter(present, lambda x: NOT list_contains(['calendar', 'inventory', 'product', 'sales', 'store'], x))) AS unexpected
FROM s
