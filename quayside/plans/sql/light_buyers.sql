-- Customers with 1 to 9 lines in 2016 of items whose search details contain 'mug'.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
), l as (select distinct * from order_lines), o as (select distinct * from customer_orders),
per as (
  select o.customer_id, count(distinct l.order_line_id) as n_lines
  from l join o on o.order_id = l.order_id
  join stock_catalog s on s.stock_item_id = l.stock_item_id
  where o.order_date >= date '2016-01-01' and o.order_date < date '2017-01-01'
    and lower(s.search_details) like '%mug%'
  group by 1
)
select per.customer_id, cur.customer_name, cur.phone_number, cur.primary_contact_name as contact_name,
       per.n_lines::bigint as n_lines
from per join cur on cur.customer_id = per.customer_id
where per.n_lines between 1 and 9
