-- Item counts for China, Japan and USA as one row.
with o as (
  select case when json_type(try_cast(custom_fields as json), '$.CountryOfManufacture')
                   in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              then json_extract_string(try_cast(custom_fields as json), '$.CountryOfManufacture') end as origin
  from stock_catalog
)
select sum(case when origin = 'China' then 1 end)::bigint as "China",
       sum(case when origin = 'Japan' then 1 end)::bigint as "Japan",
       sum(case when origin = 'USA' then 1 end)::bigint as "USA"
from o
