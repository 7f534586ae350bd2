-- Bought, sold and remaining quantity per stock group with both movements.
with m as (select distinct * from stock_moves),
g as (select distinct stock_item_id, unnest(stock_groups) as stock_group from stock_catalog),
per as (
  select g.stock_group, sum(case when m.quantity > 0 then m.quantity end) as bought,
         abs(sum(case when m.quantity < 0 then m.quantity end)) as sold
  from m join g on g.stock_item_id = m.stock_item_id where g.stock_group is not null group by 1
)
select stock_group, bought::decimal(28,3) as bought, sold::decimal(28,3) as sold,
       (bought - sold)::decimal(29,3) as remaining
from per where bought is not null and sold is not null
