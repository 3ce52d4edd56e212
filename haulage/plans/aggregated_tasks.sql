-- Logistic tasks per city and 10 s window over the whole history.
with demand as (
  select distinct on ("partition", "offset") "partition", "offset", ts, city, taskId
  from task_records
  where city is not null
),
d as (
  select city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start,
         count(*) as requiredFleet, max(ts) as ts
  from demand group by all
)
select city, window_start, window_start + interval 10 second as window_end, requiredFleet, ts from d
