-- Records, late records and late fraction per source and city.
with supply as (
  select distinct on ("partition", "offset") "partition", "offset", ts,
         location.city as city, location.country as country
  from truck_reports
  where available and location.city is not null
),
demand as (
  select distinct on ("partition", "offset") "partition", "offset", ts, city
  from task_records
  where city is not null
),
ms as (
  select *, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start,
         max(ts) over (partition by "partition" order by "offset"
                       rows between unbounded preceding and current row) as stream_time
  from supply),
md as (
  select *, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start,
         max(ts) over (partition by "partition" order by "offset"
                       rows between unbounded preceding and current row) as stream_time
  from demand),
u as (
  select 'status' as source, city, epoch_ms(window_start) + 10010 <= epoch_ms(stream_time) as late from ms
  union all
  select 'task', city, epoch_ms(window_start) + 10010 <= epoch_ms(stream_time) from md
)
select source, city, count(*) as records, count(*) filter (where late) as late,
       (count(*) filter (where late))::double / count(*) as late_fraction
from u group by all
