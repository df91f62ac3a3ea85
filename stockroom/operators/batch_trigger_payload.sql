-- Table-to-path payload of every complete batch (DuckDB dialect).
WITH m AS (
    SELECT path, size_bytes,
           regexp_extract(path, '^(landing/([a-z_]+)_(\d{4})-(\d{1,2})-(\d{1,2})\.csv)(/([^/]+))?$',
                          ['snap', 'tbl', 'y', 'm', 'd', 'rest', 'file']) AS g
    FROM landing_files
), p AS (
    SELECT size_bytes, g.tbl AS tbl, g.file AS file, g.snap AS snap,
           CASE WHEN g.snap <> '' THEN try_strptime(g.y || '-' || g.m || '-' || g.d, '%Y-%m-%d')::DATE END AS d
    FROM m
), present AS (
    SELECT d, tbl, min(snap) AS snap FROM p
    WHERE d IS NOT NULL AND size_bytes > 0 AND NOT starts_with(file, '_') GROUP BY 1, 2
), ready AS (
    SELECT d FROM present WHERE tbl IN ('calendar', 'inventory', 'product', 'sales', 'store')
    GROUP BY d HAVING count(DISTINCT tbl) = 5
), chosen AS (
    SELECT present.* FROM present JOIN ready USING (d)
    WHERE tbl IN ('calendar', 'inventory', 'product', 'sales', 'store')
)
SELECT d AS batch_date, map(list(tbl ORDER BY tbl), list(snap ORDER BY tbl)) AS paths,
       '{"conf":{' || string_agg('"' || tbl || '":"' || snap || '"', ',' ORDER BY tbl) || '}}' AS payload_json
FROM chosen GROUP BY d
