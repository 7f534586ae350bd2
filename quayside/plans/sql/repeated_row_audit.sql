-- Rows, distinct rows and repeated first-column ids per re-sent table.
select 'customer_orders' as table_name, (select count(*) from customer_orders)::bigint as n_rows,
       (select count(*) from (select distinct * from customer_orders))::bigint as n_distinct,
       (select count(*) from (select order_id from customer_orders group by 1 having count(*) > 1))::bigint as n_repeated_ids
union all
select 'order_lines', (select count(*) from order_lines), (select count(*) from (select distinct * from order_lines)),
       (select count(*) from (select order_line_id from order_lines group by 1 having count(*) > 1))
union all
select 'invoices', (select count(*) from invoices), (select count(*) from (select distinct * from invoices)),
       (select count(*) from (select invoice_id from invoices group by 1 having count(*) > 1))
union all
select 'stock_moves', (select count(*) from stock_moves), (select count(*) from (select distinct * from stock_moves)),
       (select count(*) from (select stock_item_transaction_id from stock_moves group by 1 having count(*) > 1))
