-- Valid tasks with the canonical dimension city and its country.
with r as (
  select distinct on ("partition", "offset") "partition", "offset", ts, taskId, city as raw_city
  from task_records
)
select r."partition", r."offset", r.ts, r.taskId, c.city, c.country
from r join city_dim c
  on c.city = upper(regexp_replace(r.raw_city, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
where r.taskId is not null and regexp_replace(r.taskId, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
