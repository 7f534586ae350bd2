-- Weeks of stock cover per catalog item at 2016-01-01: ledger balance over mean weekly demand of the prior 12 weeks.
with m as (
  select stock_item_id, sum(quantity) as on_hand
  from (select distinct * from stock_moves) where transaction_occurred_when < timestamp '2016-01-01 00:00:00' group by 1
), d as (
  select l.stock_item_id, sum(l.quantity) / 12.0 as avg_weekly_demand
  from (select distinct * from order_lines) l
  join (select distinct order_id, order_date from customer_orders) o on o.order_id = l.order_id
  where o.order_date >= date '2016-01-01' - interval 84 day and o.order_date < date '2016-01-01'
  group by 1
)
select s.stock_item_id, s.stock_item_name, coalesce(m.on_hand, 0)::decimal(28,3) as on_hand,
       coalesce(d.avg_weekly_demand, 0.0)::double as avg_weekly_demand,
       case when coalesce(d.avg_weekly_demand, 0) > 0 then coalesce(m.on_hand, 0)::double / d.avg_weekly_demand end as weeks_of_cover
from stock_catalog s left join m on m.stock_item_id = s.stock_item_id left join d on d.stock_item_id = s.stock_item_id
