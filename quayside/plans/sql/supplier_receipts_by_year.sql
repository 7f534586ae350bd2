-- Receipts per supplier and year from the ledger.
with m as (select distinct * from stock_moves)
select m.supplier_id, s.supplier_name, year(m.transaction_occurred_when)::int as year,
       sum(m.quantity)::decimal(28,3) as received, count(*)::bigint as n_receipts,
       count(*) filter (where m.purchase_order_id is null)::bigint as n_without_po
from m join trade_suppliers s on s.supplier_id = m.supplier_id
where m.quantity > 0
group by all
