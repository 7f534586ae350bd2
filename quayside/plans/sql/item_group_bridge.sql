-- One row per item and distinct group name.
select distinct stock_item_id, unnest(stock_groups) as stock_group from stock_catalog
