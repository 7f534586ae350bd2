-- Per ordering customer: orders, lines, rounded gross, first and last order date.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
), o as (select distinct * from customer_orders),
l as (select distinct * from order_lines),
per_order as (
  select o.order_id, o.customer_id, o.order_date, count(l.order_line_id) as n_lines,
         sum(l.quantity * l.unit_price * (1 + l.tax_rate * 0.01)) as gross
  from o left join l on l.order_id = o.order_id group by all
)
select p.customer_id, cur.customer_name, count(*)::bigint as n_orders, sum(n_lines)::bigint as n_lines,
       coalesce(round(sum(gross), 2), 0)::decimal(38,2) as gross,
       min(order_date) as first_order, max(order_date) as last_order
from per_order p left join cur on cur.customer_id = p.customer_id
group by p.customer_id, cur.customer_name
