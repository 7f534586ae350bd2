-- Customers per state at 2015-01-01 and now, using current city geography.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
), city as (
  select * from geo_cities
  qualify row_number() over (partition by city_id order by valid_from desc) = 1
), then_ as (
  select city.state_province_name, count(distinct b.customer_id) as n
  from buyer_versions b join city on city.city_id = b.delivery_city_id
  where b.valid_from <= timestamp '2015-01-01 00:00:00' and timestamp '2015-01-01 00:00:00' < b.valid_to
  group by 1
), now_ as (
  select city.state_province_name, count(distinct c.customer_id) as n
  from cur c join city on city.city_id = c.delivery_city_id group by 1
)
select t.state_province_name, t.n::bigint as n_then, n.n::bigint as n_now, (n.n - t.n)::bigint as increase
from then_ t join now_ n using (state_province_name)
