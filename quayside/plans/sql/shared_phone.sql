-- Customers whose phone equals their primary contact's phone, character by character.
with cur as (
  select * from buyer_versions
  qualify row_number() over (partition by customer_id order by valid_from desc) = 1
)
select customer_id, customer_name, primary_contact_name as contact_name, phone_number as phone
from cur where phone_number = primary_contact_phone
