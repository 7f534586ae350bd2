-- Each customer's paying account through bill-to links; a cycle pays by its smallest id.
with recursive cur as (
  select customer_id, bill_to_customer_id from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
),
nxt as (
  select customer_id as c,
         case when bill_to_customer_id <> customer_id and bill_to_customer_id in (select customer_id from cur)
              then bill_to_customer_id end as n
  from cur
),
walk(c, cur, hops, path) as (
  select c, c, 0, [c] from nxt
  union all
  select w.c, x.n, w.hops + 1, list_append(w.path, x.n)
  from walk w join nxt x on x.c = w.cur
  where x.n is not null and not list_contains(w.path, x.n)
),
ends as (select c, arg_max(cur, hops) as last_node, max(hops) as hops, arg_max(path, hops) as path from walk group by 1),
cyc as (
  select e.c, e.hops, e.path, x.n as back_to from ends e join nxt x on x.c = e.last_node
)
select e.c as customer_id,
       coalesce(
         case when y.back_to is null then e.last_node end,
         list_min(y.path[list_position(y.path, y.back_to):])) as paying_customer_id,
       (case when y.back_to is null then e.hops
             else list_position(y.path, list_min(y.path[list_position(y.path, y.back_to):])) - 1 end)::int as hops
from ends e left join cyc y on y.c = e.c
