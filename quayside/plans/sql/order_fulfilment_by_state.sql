-- Orders delivered, on time and in full per customer state and order month.
with o as (select distinct * from customer_orders), l as (select distinct * from order_lines),
i as (select distinct * from invoices where not is_credit_note),
cust as (select * from buyer_versions qualify row_number() over (partition by customer_id order by valid_from desc) = 1),
city as (select * from geo_cities qualify row_number() over (partition by city_id order by valid_from desc) = 1),
wanted as (select order_id, stock_item_id, sum(quantity) as q from l group by 1, 2),
billed as (
  select i.order_id, x.stock_item_id, sum(x.quantity) as q from i join invoice_lines x using (invoice_id) group by 1, 2
),
filled as (
  select w.order_id, bool_and(coalesce(b.q, 0) >= w.q) as in_full
  from wanted w left join billed b on b.order_id = w.order_id and b.stock_item_id = w.stock_item_id group by 1
),
delivery as (
  select order_id, max(confirmed_delivery_time)::date as day from i
  group by 1 having count(*) = count(confirmed_delivery_time)
)
select city.country_name, city.state_province_code, date_trunc('month', o.order_date)::date as month,
       count(*) as n_orders, count(d.day) as n_delivered,
       count(*) filter (where d.day <= o.expected_delivery_date) as n_on_time,
       count(*) filter (where d.day is not null and f.in_full) as n_in_full,
       count(*) filter (where d.day <= o.expected_delivery_date and f.in_full) as n_perfect,
       avg(d.day - o.order_date) as avg_days
from o join filled f using (order_id) left join delivery d using (order_id)
join cust using (customer_id) join city on city.city_id = cust.delivery_city_id
group by 1, 2, 3
