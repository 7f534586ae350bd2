-- Orders target after daily loads for 2013-01-10 .. 2013-01-14: one row per order with lines.
with o as (select distinct * from customer_orders), l as (select distinct * from order_lines)
select o.order_id, o.order_date,
       round(sum(l.quantity * l.unit_price * (1 + l.tax_rate * 0.01)), 2)::decimal(18,2) as order_total,
       o.customer_id
from o join l on l.order_id = o.order_id
where o.order_date between date '2013-01-10' and date '2013-01-14'
group by o.order_id, o.order_date, o.customer_id
