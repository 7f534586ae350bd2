-- Order lines of 2014-07-01 with item, address, geography, customer, contact and phone.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
), city as (
  select * from geo_cities
  qualify row_number() over (partition by city_id order by valid_from desc) = 1
), l as (select distinct * from order_lines), o as (select distinct * from customer_orders)
select l.order_line_id, l.order_id, s.stock_item_name, l.quantity,
       c.delivery_address_line1 as address1, c.delivery_address_line2 as address2,
       city.city_name, city.state_province_code as state, city.country_name,
       c.customer_name, k.primary_contact_name as contact_name, c.phone_number as phone
from l join o on o.order_id = l.order_id
join stock_catalog s on s.stock_item_id = l.stock_item_id
join cur c on c.customer_id = o.customer_id
join city on city.city_id = c.delivery_city_id
join cur k on k.primary_contact_person_id = o.contact_person_id
where o.order_date = date '2014-07-01'
