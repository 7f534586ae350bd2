-- Units, lines and net value per item and order month.
with l as (select distinct * from order_lines), o as (select distinct * from customer_orders)
select l.stock_item_id, date_trunc('month', o.order_date)::date as month,
       sum(l.quantity)::bigint as quantity, count(*)::bigint as n_lines,
       coalesce(sum(l.quantity * l.unit_price), 0)::decimal(38,2) as net
from l join o on o.order_id = l.order_id group by all
