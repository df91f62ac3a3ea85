-- Product pairs in at least three baskets, with support and lift (DuckDB dialect).
WITH items AS (
    SELECT DISTINCT store_key, trans_dt, trans_id, prod_key FROM pos_sales
    WHERE store_key IS NOT NULL AND trans_dt IS NOT NULL AND trans_id IS NOT NULL AND prod_key IS NOT NULL
), n AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT store_key, trans_dt, trans_id FROM pos_sales
                              WHERE store_key IS NOT NULL AND trans_dt IS NOT NULL AND trans_id IS NOT NULL)
), per AS (SELECT prod_key, count(*) AS c FROM items GROUP BY 1),
pairs AS (
    SELECT a.prod_key AS prod_a, b.prod_key AS prod_b, count(*) AS both_
    FROM items a JOIN items b ON a.store_key = b.store_key AND a.trans_dt = b.trans_dt
         AND a.trans_id = b.trans_id AND a.prod_key < b.prod_key
    GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.prod_a, p.prod_b, p.both_ AS baskets_both, pa.c AS baskets_a, pb.c AS baskets_b,
       p.both_::DOUBLE / n.n AS support, p.both_::DOUBLE * n.n / (pa.c * pb.c) AS lift
FROM pairs p JOIN per pa ON pa.prod_key = p.prod_a JOIN per pb ON pb.prod_key = p.prod_b, n
