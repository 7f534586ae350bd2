WITH o AS (SELECT DISTINCT * FROM customer_orders), l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT l.order_line_id, l.order_id, o.customer_id, l.stock_item_id, o.order_date, l.unit_price
      FROM l JOIN o ON o.order_id = l.order_id),
d AS (SELECT customer_id, stock_item_id, order_date,
             arg_max({'id': order_line_id, 'price': unit_price}, (order_id, order_line_id)) AS best
      FROM x WHERE unit_price IS NOT NULL GROUP BY ALL)
SELECT x.order_line_id, x.customer_id, x.stock_item_id, x.order_date, x.unit_price,
       d.best.id AS last_order_line_id, d.order_date AS last_order_date, d.best.price AS last_price
FROM x ASOF LEFT JOIN d
  ON x.customer_id = d.customer_id AND x.stock_item_id = d.stock_item_id AND x.order_date > d.order_date
