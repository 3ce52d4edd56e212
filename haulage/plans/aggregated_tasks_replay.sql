-- Closed demand windows per partition after per-record late drops against the partition clock.
with demand as (
  select distinct on ("partition", "offset") "partition", "offset", ts, city
  from task_records
  where city is not null
),
m as (
  select *, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start,
         max(ts) over (partition by "partition" order by "offset"
                       rows between unbounded preceding and current row) as stream_time
  from demand),
k as (select * from m where epoch_ms(window_start) + 10010 > epoch_ms(stream_time)),
f as (select "partition", max(ts) as final_time from demand group by 1)
select k."partition", city, window_start, window_start + interval 10 second as window_end,
       count(*) as requiredFleet, max(ts) as ts
from k join f on k."partition" = f."partition"
where epoch_ms(window_start) + 10010 <= epoch_ms(f.final_time)
group by k."partition", city, window_start
