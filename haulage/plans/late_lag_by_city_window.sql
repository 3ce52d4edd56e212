-- Late records per source, city and window, with how far past the window's close (end + 10 ms) they came.
with supply as (
  select distinct on ("partition", "offset") "partition", "offset", ts, location.city as city
  from truck_reports
  where available and location.city is not null
),
demand as (
  select distinct on ("partition", "offset") "partition", "offset", ts, city
  from task_records
  where city is not null
),
m as (
  select 'status' as source, city, ts,
         max(ts) over (partition by "partition" order by "offset"
                       rows between unbounded preceding and current row) as stream_time
  from supply
  union all
  select 'task', city, ts,
         max(ts) over (partition by "partition" order by "offset"
                       rows between unbounded preceding and current row)
  from demand
),
late as (
  select source, city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start,
         epoch_ms(stream_time) - ((epoch_ms(ts) // 10000) * 10000 + 10010) as lag
  from m
  where (epoch_ms(ts) // 10000) * 10000 + 10010 <= epoch_ms(stream_time)
)
select source, city, window_start, count(*) as late_records, max(lag) as max_lag_ms, avg(lag) as avg_lag_ms
from late group by all
