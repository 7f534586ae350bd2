-- Invoices whose second delivery event has a name but no status.
with i as (select distinct * from invoices),
j as (select invoice_id, order_id, try_cast(returned_delivery_data as json) as v from i),
s as (
  select invoice_id, order_id,
    case when json_type(v, '$.Events[1].Event') in ('VARCHAR','BIGINT','UBIGINT','DOUBLE') then json_extract_string(v, '$.Events[1].Event') end as ev,
    case when json_type(v, '$.Events[1].Status') in ('VARCHAR','BIGINT','UBIGINT','DOUBLE') then json_extract_string(v, '$.Events[1].Status') end as st,
    case when json_type(v, '$.Events[1].Comment') in ('VARCHAR','BIGINT','UBIGINT','DOUBLE') then json_extract_string(v, '$.Events[1].Comment') end as comment
  from j
)
select invoice_id, order_id, comment from s where ev is not null and st is null
