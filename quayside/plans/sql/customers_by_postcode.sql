-- Customers per delivery postal code, current versions.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
)
select delivery_postal_code as postal_code, count(*)::bigint as n from cur group by 1
