-- Lines edited more than 30 days after their order date.
with l as (select distinct * from order_lines), o as (select distinct * from customer_orders)
select l.order_line_id, l.order_id, o.order_date, l.last_edited_when,
       date_diff('day', o.order_date, l.last_edited_when::date)::int as lag_days
from l join o on o.order_id = l.order_id
where l.last_edited_when > o.order_date::timestamp + interval 30 day
