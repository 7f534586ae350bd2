-- Orders in 2015 per customer whose current delivery city is in state MS.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
), city as (
  select * from geo_cities
  qualify row_number() over (partition by city_id order by valid_from desc) = 1
), o as (select distinct * from customer_orders)
select o.customer_id, count(distinct o.order_id)::bigint as n_orders
from o join cur on cur.customer_id = o.customer_id
join city on city.city_id = cur.delivery_city_id
where lower(rtrim(city.state_province_code)) = 'ms'
  and o.order_date >= date '2015-01-01' and o.order_date < date '2016-01-01'
group by o.customer_id
