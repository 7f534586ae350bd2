-- Cleaned rows of all landed contact files: fields stripped of Unicode white space, names title-cased per letter run, phone hyphens removed, empty fields NULL.
with f as (select string_split_regex(content, '\r?\n') as lines from landed_files where feed = 'contact_tsv'),
l as (select unnest(lines[2:]) as line from f),
d as (select string_split(line, chr(9)) as x from l
      where line <> ''),
c as (
  select list_transform(range(1, 6), lambda i: nullif(regexp_replace(x[i], '^[\t\n\x0B\f\r\x{85}\p{Z}\x{1c}-\x{1f}]+|[\t\n\x0B\f\r\x{85}\p{Z}\x{1c}-\x{1f}]+$', '', 'g'), '')) as v
  from d
)
select array_to_string(list_transform(regexp_extract_all(v[1], '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: upper(w[1]) || lower(w[2:])), '') as first_name,
       array_to_string(list_transform(regexp_extract_all(v[2], '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'), lambda w: upper(w[1]) || lower(w[2:])), '') as last_name,
       v[3] as email, nullif(replace(v[4], '-', ''), '') as phone, v[5] as address
from c
