-- One row per delivery event with typed fields.
with i as (select distinct invoice_id, returned_delivery_data from invoices),
j as (select invoice_id, try_cast(returned_delivery_data as json) as v from i),
e as (
  select invoice_id, unnest(json_extract(v, '$.Events[*]')) as e,
         unnest(range(json_array_length(v, '$.Events')::bigint)) as event_index
  from j where json_type(v, '$.Events') = 'ARRAY'
)
select invoice_id, event_index::int as event_index,
  case when json_type(e, '$.Event') in ('VARCHAR','BIGINT','UBIGINT','DOUBLE') then json_extract_string(e, '$.Event') end as event,
  try_cast(case when json_type(e, '$.EventTime') in ('VARCHAR','BIGINT','UBIGINT','DOUBLE') then json_extract_string(e, '$.EventTime') end as timestamp) as event_time,
  case when json_type(e, '$.Status') in ('VARCHAR','BIGINT','UBIGINT','DOUBLE') then json_extract_string(e, '$.Status') end as status,
  case when json_type(e, '$.Comment') in ('VARCHAR','BIGINT','UBIGINT','DOUBLE') then json_extract_string(e, '$.Comment') end as comment,
  try_cast(json_extract(e, '$.DriverID') as bigint) as driver_id
from e
