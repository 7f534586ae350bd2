-- Customer dimension after yearly runs: a row begins where the customer of the day differs from that of the run before.
with runs as (
  select make_timestamp(y, 1, 1, 0, 0, 0) as t, lead(make_timestamp(y, 1, 1, 0, 0, 0)) over (order by y) as next_t
  from range(2013, 2019) r(y)
), day as (
  select t, v.customer_id, struct_pack(customer_name, bill_to_customer_id, customer_category, buying_group_name,
                                       primary_contact_name, delivery_city_id, delivery_postal_code) as a
  from runs join buyer_versions v on v.valid_from <= t and t < v.valid_to
  qualify row_number() over (partition by t, v.customer_id order by v.valid_from desc) = 1
), seen as (
  select d.*, lag(a) over w as before_a, lag(t) over w as before_t from day d
  window w as (partition by customer_id order by t)
), marked as (
  select s.*, s.before_t is null or p.next_t is distinct from s.t as fresh,
         list_filter([
           case when a.customer_name is distinct from before_a.customer_name then 'customer_name' end,
           case when a.bill_to_customer_id is distinct from before_a.bill_to_customer_id then 'bill_to_customer_id' end,
           case when a.customer_category is distinct from before_a.customer_category then 'customer_category' end,
           case when a.buying_group_name is distinct from before_a.buying_group_name then 'buying_group_name' end,
           case when a.primary_contact_name is distinct from before_a.primary_contact_name then 'primary_contact_name' end,
           case when a.delivery_city_id is distinct from before_a.delivery_city_id then 'delivery_city_id' end,
           case when a.delivery_postal_code is distinct from before_a.delivery_postal_code then 'delivery_postal_code' end
         ], lambda x: x is not null) as changed
  from seen s left join runs p on p.t = s.before_t
), begun as (
  select customer_id, a, t, case when not fresh then changed end as changed_columns,
         lead(t) over (partition by customer_id order by t) as next_begun
  from marked where fresh or len(changed) > 0
), gone as (  -- the first run after a customer's last day in a row of days
  select d.customer_id, r.next_t as t from day d join runs r on r.t = d.t
  where r.next_t is not null and not exists (select 1 from day n where n.customer_id = d.customer_id and n.t = r.next_t)
)
select row_number() over (order by b.t, b.customer_id) as customer_key, b.customer_id, a.customer_name, a.bill_to_customer_id,
       a.customer_category, a.buying_group_name, a.primary_contact_name, a.delivery_city_id, a.delivery_postal_code,
       changed_columns, b.t as valid_from,
       coalesce(least(next_begun, (select min(g.t) from gone g where g.customer_id = b.customer_id and g.t > b.t)),
                timestamp '9999-12-31 23:59:59.999999') as valid_to
from begun b
