-- Cities whose current version began between 2015-01-01 and now.
with city as (
  select * from geo_cities
  qualify row_number() over (partition by city_id order by valid_from desc) = 1
)
select city_id, city_name from city
where valid_from >= timestamp '2015-01-01 00:00:00' and valid_from <= localtimestamp
