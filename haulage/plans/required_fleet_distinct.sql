-- Distinct tasks and task records per city and window.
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
select city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start,
       to_timestamp((epoch_ms(ts) // 10000) * 10 + 10) as window_end,
       count(distinct taskId) as tasks, count(*) as records, max(ts) as ts
from demand where taskId is not null group by all
