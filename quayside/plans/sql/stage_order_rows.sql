-- One staging row per order line with current city, business ids and per-line amounts.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
), city as (select distinct city_id from geo_cities),
l as (select distinct * from order_lines), o as (select distinct * from customer_orders),
rows_ as (
  select c.delivery_city_id as city_id, o.customer_id, l.stock_item_id, o.order_date,
         l.picking_completed_when::date as picked_date, o.salesperson_person_id as salesperson_id,
         o.picked_by_person_id as picker_id, o.order_id, l.order_line_id, l.description, 'Each' as package,
         l.quantity, l.unit_price, l.tax_rate,
         round(l.quantity * l.unit_price, 2)::decimal(18,2) as total_excluding_tax,
         round(l.quantity * l.unit_price * l.tax_rate * 0.01, 2)::decimal(18,2) as tax_amount,
         round(l.quantity * l.unit_price * (1 + l.tax_rate * 0.01), 2)::decimal(18,2) as total_including_tax
  from l join o on o.order_id = l.order_id
  join stock_catalog s on s.stock_item_id = l.stock_item_id
  join cur c on c.customer_id = o.customer_id
  join city on city.city_id = c.delivery_city_id
)
select row_number() over (order by order_id, order_line_id)::bigint as order_staging_key,
       city_id, customer_id, stock_item_id, order_date, picked_date, salesperson_id, picker_id, order_id,
       description, package, quantity, unit_price, tax_rate, total_excluding_tax, tax_amount, total_including_tax
from rows_
