-- Customers with the most order lines per stock group, ties kept.
with l as (select distinct * from order_lines), o as (select distinct * from customer_orders),
g as (select distinct stock_item_id, unnest(stock_groups) as stock_group from stock_catalog),
per as (
  select g.stock_group, o.customer_id, count(*) as n
  from l join o on o.order_id = l.order_id join g on g.stock_item_id = l.stock_item_id
  where g.stock_group is not null
  group by all
)
select stock_group, customer_id from per
qualify rank() over (partition by stock_group order by n desc) = 1
