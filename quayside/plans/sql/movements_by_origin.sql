-- Ledger movements in 2015 per item country of manufacture.
with m as (select distinct * from stock_moves
           where transaction_occurred_when >= timestamp '2015-01-01' and transaction_occurred_when < timestamp '2016-01-01'),
o as (
  select stock_item_id,
         case when json_type(try_cast(custom_fields as json), '$.CountryOfManufacture')
                   in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              then json_extract_string(try_cast(custom_fields as json), '$.CountryOfManufacture') end as origin
  from stock_catalog
)
select o.origin, count(o.origin)::bigint as n from m join o on o.stock_item_id = m.stock_item_id group by 1
