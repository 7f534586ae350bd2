-- Ordered versus invoiced quantity and gross per invoice.
with i as (select distinct * from invoices where order_id is not null), l as (select distinct * from order_lines),
ord as (select order_id, sum(quantity) as q, round(sum(quantity * unit_price * (1 + tax_rate * 0.01)), 2) as g
        from l group by 1),
inv as (select invoice_id, sum(quantity) as q, sum(extended_price) as g from invoice_lines group by 1)
select i.invoice_id, i.order_id, coalesce(ord.q, 0)::bigint as ordered_quantity,
       coalesce(inv.q, 0)::bigint as invoiced_quantity,
       coalesce(ord.g, 0)::decimal(38,2) as ordered_gross, coalesce(inv.g, 0)::decimal(38,2) as invoiced_gross,
       (coalesce(ord.q, 0) = coalesce(inv.q, 0) and coalesce(ord.g, 0) = coalesce(inv.g, 0)) as matches
from i left join ord on ord.order_id = i.order_id left join inv on inv.invoice_id = i.invoice_id
