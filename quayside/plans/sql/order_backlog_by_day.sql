WITH o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT order_id, min(invoice_date) AS invoiced FROM invoices WHERE NOT is_credit_note GROUP BY order_id),
g AS (SELECT order_id, sum(quantity * unit_price * (100 + tax_rate)) AS gross FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
s AS (SELECT o.order_date AS opened, CASE WHEN invoiced IS NOT NULL THEN greatest(invoiced, o.order_date) END AS closed,
             coalesce(gross, 0) AS gross
      FROM o LEFT JOIN i USING (order_id) LEFT JOIN g USING (order_id)),
days AS (SELECT unnest(generate_series(min(opened), greatest(max(opened), max(closed)), INTERVAL 1 DAY))::DATE AS day FROM s),
r AS (SELECT day,
             (SELECT count(*) FROM s WHERE opened = day) AS n_opened,
             (SELECT count(*) FROM s WHERE closed = day) AS n_closed,
             (SELECT count(*) FROM s WHERE opened <= day AND (closed IS NULL OR closed > day)) AS n_open,
             (SELECT coalesce(sum(gross), 0) FROM s WHERE opened <= day AND (closed IS NULL OR closed > day)) AS gross
      FROM days)
SELECT day, n_opened, n_closed, n_open, (round(gross, 0) / 100)::DECIMAL(38, 2) AS open_gross,
       n_open = (SELECT max(n_open) FROM r) AS is_peak
FROM r
