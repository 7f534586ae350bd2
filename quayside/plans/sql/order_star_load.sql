-- Order fact of the star schema; keys number each dimension's members in the order of their ids.
with o as (select distinct * from customer_orders), l as (select distinct * from order_lines),
c as (select customer_id, valid_from, any_value(valid_to) as valid_to, any_value(delivery_city_id) as delivery_city_id,
             row_number() over (order by customer_id, valid_from) as k from buyer_versions group by 1, 2),
g as (select city_id, valid_from, any_value(valid_to) as valid_to,
             row_number() over (order by city_id, valid_from) as k from geo_cities group by 1, 2),
i as (select stock_item_id, row_number() over (order by stock_item_id) as k,
             case when json_type(v, '$.CountryOfManufacture') in ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                  then json_extract_string(v, '$.CountryOfManufacture') end as country
      from (select *, try_cast(custom_fields as json) as v from stock_catalog)),
n as (select country, row_number() over (order by country) as k from (select distinct country from i where country is not null)),
e as (select id, row_number() over (order by id) as k from (
        select salesperson_person_id as id from o where id is not null
        union select picked_by_person_id from o where picked_by_person_id is not null)),
oc as (
  select o.*, c.k as ck, c.valid_from as cf, c.delivery_city_id
  from o left join c on c.customer_id = o.customer_id and c.valid_from <= o.order_date and o.order_date < c.valid_to
  qualify row_number() over (partition by o.order_id order by c.valid_from desc nulls last) = 1
), og as (
  select oc.*, g.k as gk, g.valid_from as gf, g.city_id
  from oc left join g on g.city_id = oc.delivery_city_id and g.valid_from <= oc.order_date and oc.order_date < g.valid_to
  qualify row_number() over (partition by oc.order_id order by g.valid_from desc nulls last) = 1
)
select l.order_line_id, l.order_id, og.order_date, coalesce(ck, 0) as customer_key, coalesce(gk, 0) as city_key,
       coalesce(i.k, 0) as stock_item_key, coalesce(n.k, 0) as country_key, coalesce(s.k, 0) as salesperson_key,
       coalesce(p.k, 0) as picker_key, og.customer_id, cf as customer_valid_from, og.city_id, gf as city_valid_from,
       l.stock_item_id, i.country, l.quantity,
       round(l.quantity * l.unit_price * (1 + l.tax_rate * 0.01), 2)::decimal(18,2) as total_including_tax
from l join og on og.order_id = l.order_id left join i on i.stock_item_id = l.stock_item_id
left join n on n.country = i.country left join e s on s.id = og.salesperson_person_id left join e p on p.id = og.picked_by_person_id
