-- Repaired rows: quarantined records transformed among themselves, runtime negated.
with f as (
  select try_cast(content as json) as v from landed_files where feed = 'movie_json'
), recs as (
  select unnest(from_json(json_extract(v, '$.movie'), '[{"Id":"BIGINT","Title":"VARCHAR","BackdropUrl":"VARCHAR","Budget":"DOUBLE","CreatedBy":"VARCHAR","CreatedDate":"VARCHAR","ImdbUrl":"VARCHAR","OriginalLanguage":"VARCHAR","Overview":"VARCHAR","PosterUrl":"VARCHAR","Price":"DOUBLE","ReleaseDate":"VARCHAR","Revenue":"DOUBLE","RunTime":"BIGINT","Tagline":"VARCHAR","TmdbUrl":"VARCHAR","UpdatedBy":"VARCHAR","UpdatedDate":"VARCHAR","genres":[{"id":"BIGINT","name":"VARCHAR"}]}]')) as rec
  from f where json_type(v) = 'OBJECT' and json_type(v, '$.movie') = 'ARRAY'
),
ids_recs as (
  select rec.Id as Id, list_sort(list_distinct(list(g.id))) as genres_id
  from (select rec, unnest(rec.genres) as g from recs) group by rec.Id
), t_recs as (
  select distinct rec, rec.Id as Id, rec.Title as Title, rec.BackdropUrl as BackdropUrl, rec.Budget as Budget, rec.CreatedBy as CreatedBy, rec.CreatedDate as CreatedDate, rec.ImdbUrl as ImdbUrl, rec.OriginalLanguage as OriginalLanguage, rec.Overview as Overview, rec.PosterUrl as PosterUrl, rec.Price as Price, rec.ReleaseDate as ReleaseDate, rec.Revenue as Revenue, rec.RunTime as RunTime, rec.Tagline as Tagline, rec.TmdbUrl as TmdbUrl, rec.UpdatedBy as UpdatedBy, rec.UpdatedDate as UpdatedDate, i.genres_id
  from recs left join ids_recs i on i.Id is not distinct from rec.Id
), s_recs as (
  select Id, Title, BackdropUrl, case when Budget <= 1000000 then 1000000.0 else Budget end as Budget, CreatedBy, CreatedDate, ImdbUrl, OriginalLanguage, Overview, PosterUrl, Price, ReleaseDate, Revenue, RunTime, Tagline, TmdbUrl, UpdatedBy, UpdatedDate, genres_id from t_recs
),
quar as (select rec from recs where rec.RunTime <= 0),
ids_quar as (
  select rec.Id as Id, list_sort(list_distinct(list(g.id))) as genres_id
  from (select rec, unnest(rec.genres) as g from quar) group by rec.Id
), t_quar as (
  select distinct rec, rec.Id as Id, rec.Title as Title, rec.BackdropUrl as BackdropUrl, rec.Budget as Budget, rec.CreatedBy as CreatedBy, rec.CreatedDate as CreatedDate, rec.ImdbUrl as ImdbUrl, rec.OriginalLanguage as OriginalLanguage, rec.Overview as Overview, rec.PosterUrl as PosterUrl, rec.Price as Price, rec.ReleaseDate as ReleaseDate, rec.Revenue as Revenue, rec.RunTime as RunTime, rec.Tagline as Tagline, rec.TmdbUrl as TmdbUrl, rec.UpdatedBy as UpdatedBy, rec.UpdatedDate as UpdatedDate, i.genres_id
  from quar left join ids_quar i on i.Id is not distinct from rec.Id
), s_quar as (
  select Id, Title, BackdropUrl, case when Budget <= 1000000 then 1000000.0 else Budget end as Budget, CreatedBy, CreatedDate, ImdbUrl, OriginalLanguage, Overview, PosterUrl, Price, ReleaseDate, Revenue, RunTime, Tagline, TmdbUrl, UpdatedBy, UpdatedDate, genres_id from t_quar
)
select distinct Id, Title, BackdropUrl, Budget, CreatedBy, CreatedDate, ImdbUrl, OriginalLanguage, Overview, PosterUrl, Price, ReleaseDate, Revenue, -RunTime as RunTime, Tagline, TmdbUrl, UpdatedBy, UpdatedDate, genres_id from s_quar
