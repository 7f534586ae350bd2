WITH m AS (SELECT stock_item_id, transaction_occurred_when AS moment, sum(quantity) AS q FROM (SELECT DISTINCT * FROM stock_moves) GROUP BY ALL),
b AS (SELECT *, sum(q) OVER (PARTITION BY stock_item_id ORDER BY moment)::DECIMAL(28, 3) AS balance FROM m),
f AS (SELECT *, balance <= 0 AS is_out, coalesce(lag(balance) OVER w <= 0, false) AS was_out FROM b WINDOW w AS (PARTITION BY stock_item_id ORDER BY moment)),
p AS (SELECT *, sum((is_out <> was_out)::INT) OVER (PARTITION BY stock_item_id ORDER BY moment) AS n FROM f),
g AS (SELECT stock_item_id, n, min(moment) AS out_since, min(balance) AS lowest_balance FROM p WHERE is_out GROUP BY ALL),
e AS (SELECT stock_item_id, n, min(moment) AS back_when FROM p WHERE NOT is_out GROUP BY ALL)
SELECT g.stock_item_id, out_since, back_when, lowest_balance
FROM g LEFT JOIN e ON e.stock_item_id = g.stock_item_id AND e.n = g.n + 1
WHERE coalesce(back_when, (SELECT max(transaction_occurred_when) FROM stock_moves)) - out_since >= INTERVAL 24 HOUR
