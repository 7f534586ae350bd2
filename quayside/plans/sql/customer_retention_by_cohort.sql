-- Customers per first-order month who order again in each later month.
with first_month as (
  select customer_id, date_trunc('month', min(order_date))::date as cohort from customer_orders group by 1
), size as (select cohort, count(*) as n_customers from first_month group by 1)
select cohort, date_diff('month', cohort, o.order_date)::int as months_since, any_value(n_customers) as n_customers,
       count(distinct customer_id) as n_active, count(distinct customer_id) / any_value(n_customers) as share
from customer_orders o join first_month using (customer_id) join size using (cohort)
group by 1, 2
