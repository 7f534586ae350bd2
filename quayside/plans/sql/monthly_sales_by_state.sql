-- Quantity, rounded gross and orders per delivery state and order month.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
), city as (
  select * from geo_cities
  qualify row_number() over (partition by city_id order by valid_from desc) = 1
), l as (select distinct * from order_lines), o as (select distinct * from customer_orders)
select city.country_name, city.state_province_code, date_trunc('month', o.order_date)::date as month,
       sum(l.quantity)::bigint as quantity,
       round(sum(l.quantity * l.unit_price * (1 + l.tax_rate * 0.01)), 2)::decimal(38,2) as gross,
       count(distinct o.order_id)::bigint as n_orders
from l join o on o.order_id = l.order_id
join cur on cur.customer_id = o.customer_id
join city on city.city_id = cur.delivery_city_id
group by all
