-- Distinct string tags per item from custom_fields.Tags.
with j as (select stock_item_id, try_cast(custom_fields as json) as v from stock_catalog),
e as (select stock_item_id, unnest(json_extract(v, '$.Tags[*]')) as t
      from j where json_type(v, '$.Tags') = 'ARRAY')
select distinct stock_item_id, json_extract_string(t, '$') as tag from e where json_type(t) = 'VARCHAR'
