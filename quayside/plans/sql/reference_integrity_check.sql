-- Child rows whose reference has no parent row, per foreign reference.
select 'order_lines.order_id -> customer_orders.order_id' as check_name, count(order_id)::bigint as n_checked,
       count(*) filter (where order_id is not null and order_id not in (select order_id from customer_orders where order_id is not null))::bigint as n_missing
from order_lines
union all
select 'order_lines.stock_item_id -> stock_catalog.stock_item_id' as check_name, count(stock_item_id)::bigint as n_checked,
       count(*) filter (where stock_item_id is not null and stock_item_id not in (select stock_item_id from stock_catalog where stock_item_id is not null))::bigint as n_missing
from order_lines
union all
select 'customer_orders.customer_id -> buyer_versions.customer_id' as check_name, count(customer_id)::bigint as n_checked,
       count(*) filter (where customer_id is not null and customer_id not in (select customer_id from buyer_versions where customer_id is not null))::bigint as n_missing
from customer_orders
union all
select 'invoices.order_id -> customer_orders.order_id' as check_name, count(order_id)::bigint as n_checked,
       count(*) filter (where order_id is not null and order_id not in (select order_id from customer_orders where order_id is not null))::bigint as n_missing
from invoices
union all
select 'invoice_lines.invoice_id -> invoices.invoice_id' as check_name, count(invoice_id)::bigint as n_checked,
       count(*) filter (where invoice_id is not null and invoice_id not in (select invoice_id from invoices where invoice_id is not null))::bigint as n_missing
from invoice_lines
union all
select 'stock_moves.purchase_order_id -> purchase_orders.purchase_order_id' as check_name, count(purchase_order_id)::bigint as n_checked,
       count(*) filter (where purchase_order_id is not null and purchase_order_id not in (select purchase_order_id from purchase_orders where purchase_order_id is not null))::bigint as n_missing
from stock_moves
union all
select 'buyer_versions.delivery_city_id -> geo_cities.city_id' as check_name, count(delivery_city_id)::bigint as n_checked,
       count(*) filter (where delivery_city_id is not null and delivery_city_id not in (select city_id from geo_cities where city_id is not null))::bigint as n_missing
from buyer_versions
union all
select 'purchase_orders.supplier_id -> trade_suppliers.supplier_id' as check_name, count(supplier_id)::bigint as n_checked,
       count(*) filter (where supplier_id is not null and supplier_id not in (select supplier_id from trade_suppliers where supplier_id is not null))::bigint as n_missing
from purchase_orders
