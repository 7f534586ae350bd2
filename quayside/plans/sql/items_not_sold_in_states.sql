-- Catalog items never ordered in 2014 by customers delivering to AL or GA.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
), city as (
  select * from geo_cities
  qualify row_number() over (partition by city_id order by valid_from desc) = 1
), l as (select distinct * from order_lines), o as (select distinct * from customer_orders),
sold as (
  select l.stock_item_id
  from l join o on o.order_id = l.order_id
  join cur on cur.customer_id = o.customer_id
  join city on city.city_id = cur.delivery_city_id
  where o.order_date >= date '2014-01-01' and o.order_date < date '2015-01-01'
    and lower(rtrim(city.state_province_code)) in ('al', 'ga')
)
select stock_item_id, stock_item_name from stock_catalog
where stock_item_id not in (select stock_item_id from sold)
