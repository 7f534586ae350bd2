-- Orders, picked orders and mean picking delay in days per order month.
with o as (select distinct * from customer_orders)
select date_trunc('month', order_date)::date as month, count(*)::bigint as n_orders,
       count(picking_completed_when)::bigint as n_picked,
       avg(date_diff('day', order_date, picking_completed_when::date))::double as avg_delay_days
from o group by 1
