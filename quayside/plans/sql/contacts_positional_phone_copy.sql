-- Cleaned contact rows where every file after the first takes the first file's phone at the same data-row position.
with f as (
  select file_id, landed_at, string_split_regex(content, '\r?\n') as lines from landed_files where feed = 'contact_tsv'
),
d as (select file_id, list_filter(lines[2:], lambda x: x <> '') as data from f),
r as (select file_id, unnest(data) as line, unnest(range(len(data))) as pos from d),
c as (
  select file_id, pos,
         list_transform(range(1, 6), lambda i: nullif(regexp_replace(string_split(line, chr(9))[i], '^[\t\n\x0B\f\r\x{85}\p{Z}\x{1c}-\x{1f}]+|[\t\n\x0B\f\r\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g'), '')) as v
  from r
),
clean as (
  select file_id, pos,
         array_to_string(list_transform(regexp_extract_all(v[1], '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: upper(w[1]) || lower(w[2:])), '') as first_name,
         array_to_string(list_transform(regexp_extract_all(v[2], '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: upper(w[1]) || lower(w[2:])), '') as last_name,
         v[3] as email, nullif(replace(v[4], '-', ''), '') as phone, v[5] as address
  from c
),
first_file as (select file_id from f order by landed_at, file_id limit 1),
first_phones as (select pos, phone as first_phone from clean where file_id = (select file_id from first_file))
select first_name, last_name, email,
       case when file_id = (select file_id from first_file) then phone else first_phone end as phone, address
from clean left join first_phones using (pos)
