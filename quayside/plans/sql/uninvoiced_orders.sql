WITH o AS (SELECT DISTINCT * FROM customer_orders),
i AS (SELECT order_id, min(invoice_date) AS first_invoice_date FROM invoices WHERE NOT is_credit_note GROUP BY order_id)
SELECT order_id, customer_id, order_date, first_invoice_date
FROM o LEFT JOIN i USING (order_id)
WHERE order_date + 7 < (SELECT max(invoice_date) FROM invoices WHERE NOT is_credit_note)
  AND (first_invoice_date IS NULL OR first_invoice_date > order_date + 7)
