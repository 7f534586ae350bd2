-- Per supplier and order year: orders, received, on time (first receipt by the expected date), mean days late.
with r as (
  select purchase_order_id, min(transaction_occurred_when)::date as received_on
  from (select distinct * from stock_moves) where purchase_order_id is not null and quantity > 0 group by 1
)
select p.supplier_id, s.supplier_name, year(p.order_date)::int as year, count(*)::bigint as n_orders,
       count(r.received_on)::bigint as n_received,
       count(*) filter (where r.received_on <= p.expected_delivery_date)::bigint as n_on_time,
       avg(date_diff('day', p.expected_delivery_date, r.received_on))::double as avg_days_late
from purchase_orders p left join r on r.purchase_order_id = p.purchase_order_id
left join trade_suppliers s on s.supplier_id = p.supplier_id
group by all
