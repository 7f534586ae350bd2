-- The 20 items on the most distinct order lines (ties by item id).
select stock_item_id, count(*)::bigint as n_lines
from (select distinct order_line_id, stock_item_id from order_lines)
group by 1 order by n_lines desc, stock_item_id limit 20
