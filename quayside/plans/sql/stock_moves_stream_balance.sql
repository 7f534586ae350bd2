-- Balance, distinct movements and last movement time per item.
with m as (select distinct * from stock_moves)
select stock_item_id, sum(quantity)::decimal(28,3) as balance, count(*)::bigint as n_moves,
       max(transaction_occurred_when) as last_move_when
from m group by 1
