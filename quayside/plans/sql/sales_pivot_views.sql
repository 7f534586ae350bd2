-- Filled cells of the year columns 2013-2016 and of the nine listed group columns.
with m as (select distinct * from stock_moves where quantity < 0),
g as (select distinct stock_item_id, unnest(stock_groups) as stock_group from stock_catalog),
cells as (
  select g.stock_group, year(m.transaction_occurred_when)::int as stockyear, abs(sum(m.quantity))::decimal(28,3) as quantity
  from m join g on g.stock_item_id = m.stock_item_id where g.stock_group is not null group by 1, 2
)
select 'stockbyyear' as view_name, * from cells where stockyear between 2013 and 2016
union all
select 'stockbygroup', * from cells
where stock_group in ('Novelty Items', 'Clothing', 'Mugs', 'T-Shirts', 'Computing Novelties', 'USB Novelties',
                      'Furry Footwear', 'Toys', 'Packaging Materials')
