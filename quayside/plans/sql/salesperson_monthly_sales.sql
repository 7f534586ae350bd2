-- Orders and net value per salesperson and month, ranked within the month.
with l as (select distinct * from order_lines), o as (select distinct * from customer_orders),
per as (
  select o.salesperson_person_id, date_trunc('month', o.order_date)::date as month,
         count(distinct o.order_id)::bigint as n_orders,
         coalesce(sum(l.quantity * l.unit_price), 0)::decimal(38,2) as net
  from o left join l on l.order_id = o.order_id group by all
)
select *, (rank() over (partition by month order by net desc))::int as month_rank from per
