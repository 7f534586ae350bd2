-- Sold quantity per year with one column per listed stock group, in year order.
with m as (select distinct * from stock_moves where quantity < 0),
g as (select distinct stock_item_id, unnest(stock_groups) as stock_group from stock_catalog),
cells as (
  select g.stock_group, year(m.transaction_occurred_when) as y, abs(sum(m.quantity)) as q
  from m join g on g.stock_item_id = m.stock_item_id where g.stock_group is not null group by 1, 2
)
select y::int as stockyear,
       max(q) filter (where stock_group = 'Novelty Items')::decimal(28,3) as novelty_items,
       max(q) filter (where stock_group = 'Clothing')::decimal(28,3) as clothing,
       max(q) filter (where stock_group = 'Mugs')::decimal(28,3) as mugs,
       max(q) filter (where stock_group = 'T-Shirts')::decimal(28,3) as t_shirts,
       max(q) filter (where stock_group = 'Computing Novelties')::decimal(28,3) as computing_novelties,
       max(q) filter (where stock_group = 'USB Novelties')::decimal(28,3) as usb_novelties,
       max(q) filter (where stock_group = 'Furry Footwear')::decimal(28,3) as furry_footwear,
       max(q) filter (where stock_group = 'Toys')::decimal(28,3) as toys,
       max(q) filter (where stock_group = 'Packaging Materials')::decimal(28,3) as packaging_materials
from cells group by y order by y
