-- Each invoice with the unrounded tax-inclusive total of its order's lines.
with i as (select distinct * from invoices), l as (select distinct * from order_lines),
t as (select order_id, sum(quantity * unit_price * (1 + tax_rate * 0.01)) as total from l group by 1)
select i.invoice_id, i.order_id, coalesce(t.total::double, 0.0) as order_total
from i left join t on t.order_id = i.order_id
