-- Demand windows closed by the end of the input: window end + 10 ms <= greatest demand ts.
with demand as (
  select distinct on ("partition", "offset") "partition", "offset", ts, city
  from task_records
  where city is not null
),
d as (
  select city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start,
         count(*) as requiredFleet, max(ts) as ts
  from demand group by all
  having epoch_ms(to_timestamp((epoch_ms(ts) // 10000) * 10)) + 10010 <= (select epoch_ms(max(ts)) from demand)
)
select city, window_start, window_start + interval 10 second as window_end, requiredFleet, ts from d
