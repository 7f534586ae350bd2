-- Items whose search details have at least 10 characters, ignoring trailing spaces.
select stock_item_id, stock_item_name from stock_catalog where length(rtrim(search_details, ' ')) >= 10
