-- Per city, the item name with the most units ordered in 2016 by its customers; else 'No Sales'.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
), l as (select distinct * from order_lines), o as (select distinct * from customer_orders),
sums as (
  select cur.delivery_city_id as city_id, s.stock_item_name, sum(l.quantity) as qty
  from l join o on o.order_id = l.order_id
  join stock_catalog s on s.stock_item_id = l.stock_item_id
  join cur on cur.customer_id = o.customer_id
  where o.order_date >= date '2016-01-01' and o.order_date < date '2017-01-01'
  group by all
), best as (
  select city_id, stock_item_name from sums
  qualify row_number() over (partition by city_id order by qty desc, stock_item_name collate "binary" asc) = 1
)
select c.city_id, coalesce(b.stock_item_name, 'No Sales') as item
from (select distinct city_id from geo_cities) c left join best b on b.city_id = c.city_id
