-- Servable tasks per city: each partition drops its late records, the rest is counted together.
with supply as (
  select distinct on ("partition", "offset") "partition", "offset", ts, location.city as city
  from truck_reports where available and location.city is not null
),
demand as (
  select distinct on ("partition", "offset") "partition", "offset", ts, city
  from task_records where city is not null
),
records as (select 's' as side, * from supply union all select 'd', * from demand),
clocked as (
  select *, epoch_ms(ts) // 10000 as w,
         max(epoch_ms(ts)) over (partition by side, "partition" order by "offset") as stream_time,
         max(epoch_ms(ts)) over (partition by side) as final_time
  from records
),
windows as (
  select side, city, w, count(*) as n, max(epoch_ms(ts)) as stamp
  from clocked
  where w * 10000 + 10010 > stream_time and w * 10000 + 10010 <= final_time
  group by all
)
select s.city, sum(least(s.n, d.n))::bigint as numberOfTasks
from windows s join windows d
  on s.side = 's' and d.side = 'd' and s.city = d.city and abs(s.stamp - d.stamp) <= 5000
group by all
