-- Feed orders and their packages, numbered above the ids in purchase_orders and stock_catalog.
with f as (select file_id, try_cast(content as json) as v from landed_files where feed = 'purchase_order_json'),
l as (select file_id, json_extract(v, '$.PurchaseOrders[*]') as es from f where json_type(v, '$.PurchaseOrders') = 'ARRAY'),
e as (select file_id, unnest(es) as e, unnest(range(len(es))) as order_index from l),
n as (
  select *, (select max(purchase_order_id) from purchase_orders) + row_number() over (order by file_id, order_index) as purchase_order_id,
         case when json_type(e, '$.OuterPackageId') = 'ARRAY' then json_extract_string(e, '$.OuterPackageId[*]')
              else [json_extract_string(e, '$.OuterPackageId')] end as pkgs
  from e
), p as (
  select *, unnest(pkgs) as pkg, unnest(range(len(pkgs))) as package_index from n
), t as (
  select *, try_cast(json_extract_string(e, '$.Supplier') as int) as supplier_id, try_cast(pkg as int) as outer_package_id from p
)
select file_id, order_index::int as order_index, package_index::int as package_index, purchase_order_id,
       (select max(stock_item_id) from stock_catalog) + row_number() over (order by purchase_order_id, package_index) as stock_item_id,
       concat(coalesce(json_extract_string(e, '$.StockItemName'), ''), ' By supplier ', coalesce(supplier_id::varchar, ''),
              ' Package ', coalesce(outer_package_id::varchar, '')) as stock_item_name,
       supplier_id, try_cast(json_extract_string(e, '$.OrderDate') as date) as order_date,
       try_cast(json_extract_string(e, '$.ExpectedDeliveryDate') as date) as expected_delivery_date, outer_package_id,
       try_cast(json_extract_string(e, '$.QuantityPerOuter') as int) as quantity_per_outer,
       try_cast(json_extract_string(e, '$.UnitPrice') as decimal(18,2)) as unit_price
from t
