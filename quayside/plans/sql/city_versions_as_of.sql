-- City versions valid at 2015-01-01 00:00:00.
select * from geo_cities
where valid_from <= timestamp '2015-01-01 00:00:00' and timestamp '2015-01-01 00:00:00' < valid_to
