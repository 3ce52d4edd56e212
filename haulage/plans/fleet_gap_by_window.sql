-- Supply and demand per city and window side by side, with the truck shortfall.
with supply as (
  select distinct on ("partition", "offset") "partition", "offset", ts,
         location.city as city, location.country as country, truckId
  from truck_reports
  where available and location.city is not null
),
s as (
  select city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start,
         count(*) as fleetSize, arg_max_null(country, ("offset", "partition")) as country, max(ts) as ts
  from supply group by all
),
demand as (
  select distinct on ("partition", "offset") "partition", "offset", ts, city, taskId
  from task_records
  where city is not null
),
d as (
  select city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start,
         count(*) as requiredFleet, max(ts) as ts
  from demand group by all
)
select coalesce(s.city, d.city) as city, coalesce(s.window_start, d.window_start) as window_start,
       coalesce(s.fleetSize, 0) as fleetSize, coalesce(d.requiredFleet, 0) as requiredFleet,
       coalesce(d.requiredFleet, 0) - coalesce(s.fleetSize, 0) as gap
from s full outer join d on s.city = d.city and s.window_start = d.window_start
