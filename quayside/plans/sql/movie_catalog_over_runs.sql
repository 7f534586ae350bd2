-- Movie catalog: the latest landed record with a runtime for every id, with the genre ids of all its records.
with files as (
  select file_id, landed_at, try_cast(content as json) as v from landed_files where feed = 'movie_json'
), recs as (
  select file_id, landed_at, generate_subscripts(m, 1) as idx, unnest(m) as rec from (
    select file_id, landed_at, from_json(json_extract(v, '$.movie'), '[{"Id":"BIGINT","Title":"VARCHAR","BackdropUrl":"VARCHAR","Budget":"DOUBLE","CreatedBy":"VARCHAR","CreatedDate":"VARCHAR","ImdbUrl":"VARCHAR","OriginalLanguage":"VARCHAR","Overview":"VARCHAR","PosterUrl":"VARCHAR","Price":"DOUBLE","ReleaseDate":"VARCHAR","Revenue":"DOUBLE","RunTime":"BIGINT","Tagline":"VARCHAR","TmdbUrl":"VARCHAR","UpdatedBy":"VARCHAR","UpdatedDate":"VARCHAR","genres":[{"id":"BIGINT","name":"VARCHAR"}]}]') as m
    from files where json_type(v) = 'OBJECT' and json_type(v, '$.movie') = 'ARRAY')
), ids as (
  select Id, list_sort(list_distinct(list(g))) as genres_id
  from (select rec.Id as Id, unnest(rec.genres).id as g from recs) where g is not null group by Id
), latest as (
  select rec from recs where rec.Id is not null and rec.RunTime is not null
  qualify row_number() over (partition by rec.Id order by landed_at desc, file_id desc, idx desc) = 1
)
select rec.Id, rec.Title, rec.BackdropUrl, case when rec.Budget <= 1000000 then 1000000.0 else rec.Budget end as Budget,
       rec.CreatedBy, rec.CreatedDate, rec.ImdbUrl, rec.OriginalLanguage, rec.Overview, rec.PosterUrl, rec.Price,
       rec.ReleaseDate, rec.Revenue, abs(rec.RunTime) as RunTime, rec.Tagline, rec.TmdbUrl, rec.UpdatedBy, rec.UpdatedDate,
       genres_id
from latest left join ids on ids.Id = rec.Id
