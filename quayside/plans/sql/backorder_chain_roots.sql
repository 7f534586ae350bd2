-- Each order's chain root through backorder links (smallest parent first) and depth.
with recursive o as (select distinct order_id, backorder_order_id from customer_orders),
parent as (
  select backorder_order_id as child, min(order_id) as parent from o
  where backorder_order_id is not null and backorder_order_id in (select order_id from o)
  group by 1
),
walk(order_id, cur, depth, path) as (
  select order_id, order_id, 0, [order_id] from o
  union all
  select w.order_id, p.parent, w.depth + 1, list_append(w.path, p.parent)
  from walk w join parent p on p.child = w.cur
  where not list_contains(w.path, p.parent)
),
last_ as (select order_id, arg_max(cur, depth) as cur, max(depth) as depth from walk group by 1)
select l.order_id,
       case when p.parent is null then l.cur end as root_order_id,
       case when p.parent is null then l.depth end::int as depth
from last_ l left join parent p on p.child = l.cur
