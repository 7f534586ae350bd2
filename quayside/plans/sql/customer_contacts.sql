-- Each customer's current contact numbers and buying group.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
)
select customer_id, customer_name, phone_number as phone, fax_number as fax,
       buying_group_name as company, primary_contact_phone as contact_phone,
       primary_contact_fax as contact_fax
from cur
