-- Customer versions valid at 2015-01-01 00:00:00.
select customer_id, customer_name, delivery_city_id, valid_from, valid_to
from buyer_versions
where valid_from <= timestamp '2015-01-01 00:00:00' and timestamp '2015-01-01 00:00:00' < valid_to
