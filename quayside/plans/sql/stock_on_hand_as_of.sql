-- Stock on hand per catalog item before 2016-01-01.
with m as (select distinct * from stock_moves where transaction_occurred_when < timestamp '2016-01-01 00:00:00')
select s.stock_item_id, s.stock_item_name, coalesce(sum(m.quantity), 0)::decimal(28,3) as on_hand,
       count(m.stock_item_transaction_id)::bigint as n_moves
from stock_catalog s left join m on m.stock_item_id = s.stock_item_id
group by all
