-- Ledger rows on 2013 purchase orders, each with its item's total over such rows.
with m as (select distinct * from stock_moves),
k as (
  select m.stock_item_id, s.stock_item_name, m.quantity
  from m join purchase_orders p on p.purchase_order_id = m.purchase_order_id
  join stock_catalog s on s.stock_item_id = m.stock_item_id
  where p.order_date >= date '2013-01-01' and p.order_date < date '2014-01-01'
)
select stock_item_name, (sum(quantity) over (partition by stock_item_id))::decimal(28,3) as total_quantity from k
