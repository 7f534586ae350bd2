-- Purchase-order headers from the feed, one per order element and outer package value.
with f as (select try_cast(content as json) as v from landed_files where feed = 'purchase_order_json'),
e as (select unnest(json_extract(v, '$.PurchaseOrders[*]')) as e from f where json_type(v, '$.PurchaseOrders') = 'ARRAY'),
p as (
  select e, case when json_type(e, '$.OuterPackageId') = 'ARRAY'
                 then json_extract_string(e, '$.OuterPackageId[*]')
                 else [json_extract_string(e, '$.OuterPackageId')] end as pkgs
  from e
)
select try_cast(json_extract_string(e, '$.Supplier') as int) as supplier_id,
       try_cast(json_extract_string(e, '$.OrderDate') as date) as order_date,
       1 as delivery_method_id, 1 as contact_person_id, true as is_order_finalized, 1 as last_edited_by
from p, unnest(pkgs) as u(pkg)
