-- Supply and demand records dropped as late, with the partition clock at their arrival.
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
  from demand)
select 'status' as source, "partition", "offset", ts, city, window_start, stream_time
from ms where epoch_ms(window_start) + 10010 <= epoch_ms(stream_time)
union all
select 'task', "partition", "offset", ts, city, window_start, stream_time
from md where epoch_ms(window_start) + 10010 <= epoch_ms(stream_time)
