-- Items whose CountryOfManufacture is China, ignoring case and trailing spaces.
with o as (
  select stock_item_id, stock_item_name,
         case when json_type(try_cast(custom_fields as json), '$.CountryOfManufacture')
                   in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              then json_extract_string(try_cast(custom_fields as json), '$.CountryOfManufacture') end as origin
  from stock_catalog
)
select * from o where lower(rtrim(origin, ' ')) = 'china'
