-- Stock items from the purchase-order feed, one per order element and outer package value.
with f as (select try_cast(content as json) as v from landed_files where feed = 'purchase_order_json'),
e as (select unnest(json_extract(v, '$.PurchaseOrders[*]')) as e from f where json_type(v, '$.PurchaseOrders') = 'ARRAY'),
p as (
  select e, case when json_type(e, '$.OuterPackageId') = 'ARRAY'
                 then json_extract_string(e, '$.OuterPackageId[*]')
                 else [json_extract_string(e, '$.OuterPackageId')] end as pkgs
  from e
),
r as (
  select e, try_cast(pkg as int) as outer_package_id,
         try_cast(json_extract_string(e, '$.Supplier') as int) as supplier_id,
         json_extract_string(e, '$.CountryOfManufacture') as origin, json_extract_string(e, '$.Range') as rng
  from p, unnest(pkgs) as u(pkg)
)
select concat(coalesce(json_extract_string(e, '$.StockItemName'), ''), ' By supplier ', coalesce(supplier_id::varchar, ''),
              ' Package ', coalesce(outer_package_id::varchar, '')) as stock_item_name,
       supplier_id,
       try_cast(json_extract_string(e, '$.UnitPackageId') as int) as unit_package_id,
       outer_package_id,
       json_extract_string(e, '$.Brand') as brand,
       try_cast(json_extract_string(e, '$.LeadTimeDays') as int) as lead_time_days,
       try_cast(json_extract_string(e, '$.QuantityPerOuter') as int) as quantity_per_outer,
       try_cast(json_extract_string(e, '$.TaxRate') as decimal(18,3)) as tax_rate,
       try_cast(json_extract_string(e, '$.UnitPrice') as decimal(18,2)) as unit_price,
       try_cast(json_extract_string(e, '$.RecommendedRetailPrice') as decimal(18,2)) as recommended_retail_price,
       try_cast(json_extract_string(e, '$.TypicalWeightPerUnit') as decimal(18,3)) as typical_weight_per_unit,
       '[{' || concat_ws(',', case when origin is not null then '"CountryOrigin":' || to_json(origin) end,
                              case when rng is not null then '"Range":' || to_json(rng) end) || '}]' as custom_fields,
       false as is_chiller_stock, 1 as last_edited_by
from r
