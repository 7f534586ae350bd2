-- Daily loads for 2013-01-10 .. 14, then delete before 2013-01-01 and append 2013-01-01 .. 2013-01-08.
with o as (select distinct * from customer_orders), l as (select distinct * from order_lines),
totals as (
  select o.order_id, o.order_date,
         round(sum(l.quantity * l.unit_price * (1 + l.tax_rate * 0.01)), 2)::decimal(18,2) as order_total,
         o.customer_id
  from o join l on l.order_id = o.order_id group by o.order_id, o.order_date, o.customer_id
)
select * from totals where order_date between date '2013-01-10' and date '2013-01-14'
union all
select * from totals where order_date between date '2013-01-01' and date '2013-01-08'
