-- Mean purchase-order lead time per supplier state and order month, truncated toward zero.
with city as (
  select * from geo_cities
  qualify row_number() over (partition by city_id order by valid_from desc) = 1
)
select city.state_province_code,
       trunc(avg(date_diff('day', p.order_date, p.expected_delivery_date)))::int as days,
       month(p.order_date)::int as month
from purchase_orders p join trade_suppliers s on s.supplier_id = p.supplier_id
join city on city.city_id = s.delivery_city_id
group by city.state_province_code, month(p.order_date)
order by 1, 3
