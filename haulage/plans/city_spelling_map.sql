-- Raw city spellings with their canonical dimension city and record counts per topic.
with s as (
  select distinct on ("partition", "offset") location.city as spelling from truck_reports where location.city is not null
), t as (
  select distinct on ("partition", "offset") city as spelling from task_records where city is not null
), u as (
  select spelling, 1 as s, 0 as t from s union all select spelling, 0, 1 from t
), counts as (
  select spelling, sum(s)::bigint as status_records, sum(t)::bigint as task_records from u group by spelling
)
select counts.spelling, c.city as canonical, status_records, task_records
from counts left join city_dim c
  on c.city = upper(regexp_replace(counts.spelling, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
