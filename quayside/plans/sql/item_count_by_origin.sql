-- Items per country of manufacture; the NULL row counts 0.
with o as (
  select case when json_type(try_cast(custom_fields as json), '$.CountryOfManufacture')
                   in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              then json_extract_string(try_cast(custom_fields as json), '$.CountryOfManufacture') end as origin
  from stock_catalog
)
select origin, count(origin)::bigint as n from o group by 1
