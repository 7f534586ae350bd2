-- Item pairs on common orders with their lift over chance.
with held as (select distinct order_id, stock_item_id as item from order_lines),
per_item as (select item, count(*) as n from held group by 1),
pairs as (
  select a.item as item_a, b.item as item_b, count(*) as n_together
  from held a join held b on a.order_id = b.order_id and a.item < b.item group by 1, 2
)
select item_a, item_b, n_together, x.n as n_a, y.n as n_b,
       n_together::double * (select count(distinct order_id) from order_lines) / (x.n::double * y.n) as lift
from pairs join per_item x on x.item = item_a join per_item y on y.item = item_b
