-- Customers with orders before 2016-01-01 and none since.
with o as (select distinct order_id, customer_id, order_date from customer_orders)
select customer_id,
       count(distinct order_id) filter (where order_date < date '2016-01-01')::bigint as n_before,
       count(distinct order_id) filter (where order_date >= date '2016-01-01')::bigint as n_since
from o group by customer_id
having n_before > 0 and n_since = 0
