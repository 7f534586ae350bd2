-- One current row per customer.
select * from buyer_versions
qualify row_number() over (partition by customer_id order by valid_from desc) = 1
