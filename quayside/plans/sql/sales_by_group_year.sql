-- Sold quantity per stock group with one column per year 2013-2016.
with m as (select distinct * from stock_moves where quantity < 0),
g as (select distinct stock_item_id, unnest(stock_groups) as stock_group from stock_catalog),
cells as (
  select g.stock_group, year(m.transaction_occurred_when) as y, abs(sum(m.quantity)) as q
  from m join g on g.stock_item_id = m.stock_item_id where g.stock_group is not null group by 1, 2
)
select stock_group,
       max(q) filter (where y = 2013)::decimal(28,3) as "2013",
       max(q) filter (where y = 2014)::decimal(28,3) as "2014",
       max(q) filter (where y = 2015)::decimal(28,3) as "2015",
       max(q) filter (where y = 2016)::decimal(28,3) as "2016"
from cells group by 1
