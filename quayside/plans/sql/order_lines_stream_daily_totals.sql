-- Distinct lines and rounded gross per order date.
with o as (select distinct * from customer_orders), l as (select distinct * from order_lines)
select o.order_date, count(*)::bigint as n_lines,
       coalesce(round(sum(l.quantity * l.unit_price * (1 + l.tax_rate * 0.01)), 2), 0)::decimal(38,2) as gross
from l join o on o.order_id = l.order_id group by 1
