-- Per landed file: format check for its feed, record count when valid, and repeated delivery flag.
with j as (
  select *, try_cast(content as json) as v, string_split_regex(content, '\r?\n') as lines from landed_files
),
k as (
  select *,
    list_filter(lines[2:], lambda x: x <> '') as data,
    list_transform(string_split(lines[1], chr(9)),
                   lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x{85}\p{Z}\x{1c}-\x{1f}]+|[\t\n\x0B\f\r\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g')) as header
  from j
),
c as (
  select file_id, feed, file_name, landed_at, content,
    case feed
      when 'movie_json' then coalesce(json_type(v) = 'OBJECT' and json_type(v, '$.movie') = 'ARRAY', false)
      when 'purchase_order_json' then coalesce(json_type(v) = 'OBJECT' and json_type(v, '$.PurchaseOrders') = 'ARRAY', false)
      when 'contact_tsv' then coalesce(header = ['FirstName', 'LastName', 'Email', 'Phone', 'Address']
                                       and coalesce(list_bool_and(list_transform(data, lambda x: len(string_split(x, chr(9))) = 5)), true), false)
      else false end as is_valid,
    case feed when 'movie_json' then json_array_length(v, '$.movie')
              when 'purchase_order_json' then json_array_length(v, '$.PurchaseOrders')
              when 'contact_tsv' then len(data) end as n
  from k
)
select file_id, feed, file_name, is_valid, case when is_valid then n end::bigint as n_records,
       row_number() over (partition by feed, file_name, content order by landed_at, file_id) > 1 as is_repeat
from c
