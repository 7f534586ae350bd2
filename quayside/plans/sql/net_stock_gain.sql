-- Catalog items whose ledger quantities sum above zero.
with m as (select distinct * from stock_moves)
select s.stock_item_id, s.stock_item_name, sum(m.quantity)::decimal(28,3) as net_quantity
from m join stock_catalog s on s.stock_item_id = m.stock_item_id
group by all having sum(m.quantity) > 0
