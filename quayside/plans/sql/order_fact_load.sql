-- The order fact after one load of the key-resolved staging rows.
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
), staged as (
select row_number() over (order by order_id, order_line_id)::bigint as order_staging_key,
       city_id, customer_id, stock_item_id, order_date, picked_date, salesperson_id, picker_id, order_id,
       description, package, quantity, unit_price, tax_rate, total_excluding_tax, tax_amount, total_including_tax
from rows_
), city_k as (select city_id, max(dim_key) as k from dim_keys where dimension = 'city' and city_id is not null group by 1),
item_k as (select stock_item_id, max(dim_key) as k from dim_keys where dimension = 'stock_item' and stock_item_id is not null group by 1),
emp_k as (select employee_id, max(dim_key) as k from dim_keys where dimension = 'employee' and employee_id is not null group by 1),
keyed as (
  select s.*, ck.k as city_key, ik.k as stock_item_key, sk.k as salesperson_key, pk.k as picker_key
  from staged s
  left join city_k ck on ck.city_id = s.city_id
  left join item_k ik on ik.stock_item_id = s.stock_item_id
  left join emp_k sk on sk.employee_id = s.salesperson_id
  left join emp_k pk on pk.employee_id = s.picker_id
)
select city_key, 0::bigint as customer_key, stock_item_key, order_date as order_date_key,
       picked_date as picked_date_key, salesperson_key, picker_key, order_id as business_order_id,
       null::bigint as business_backorder_id, description, package, quantity, unit_price, tax_rate,
       total_excluding_tax, tax_amount, total_including_tax, 0 as lineage_key
from keyed
