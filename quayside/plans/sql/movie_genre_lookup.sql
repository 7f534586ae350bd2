-- Distinct genre (id, name) pairs of landed movie records, empty names left out.
with f as (
  select try_cast(content as json) as v from landed_files where feed = 'movie_json'
), recs as (
  select unnest(from_json(json_extract(v, '$.movie'), '[{"Id":"BIGINT","Title":"VARCHAR","BackdropUrl":"VARCHAR","Budget":"DOUBLE","CreatedBy":"VARCHAR","CreatedDate":"VARCHAR","ImdbUrl":"VARCHAR","OriginalLanguage":"VARCHAR","Overview":"VARCHAR","PosterUrl":"VARCHAR","Price":"DOUBLE","ReleaseDate":"VARCHAR","Revenue":"DOUBLE","RunTime":"BIGINT","Tagline":"VARCHAR","TmdbUrl":"VARCHAR","UpdatedBy":"VARCHAR","UpdatedDate":"VARCHAR","genres":[{"id":"BIGINT","name":"VARCHAR"}]}]')) as rec
  from f where json_type(v) = 'OBJECT' and json_type(v, '$.movie') = 'ARRAY'
)
select distinct g.id as id, g.name as name from (select unnest(rec.genres) as g from recs)
where g.name is not null and g.name <> ''
