-- Items in more than one distinct stock group.
select stock_item_id, len(list_distinct(stock_groups))::bigint as n_groups
from stock_catalog where len(list_distinct(stock_groups)) > 1
