-- Rows 101 to 150 of the distinct invoices ordered by date and id.
with i as (select distinct invoice_id, customer_id, invoice_date, order_id from invoices),
n as (select row_number() over (order by invoice_date, invoice_id) as position, * from i)
select position::bigint as position, invoice_id, customer_id, invoice_date, order_id
from n where position > 100 and position <= 150
