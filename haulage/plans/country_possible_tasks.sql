-- All-time servable tasks of dimension cities rolled up to their countries.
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
),
p as (
  select s.city, s.window_start as supply_window_start, d.window_start as demand_window_start,
         s.ts as supply_ts, d.ts as demand_ts, s.fleetSize, d.requiredFleet,
         least(s.fleetSize, d.requiredFleet) as possible, greatest(s.ts, d.ts) as ts
  from s join d on s.city = d.city and abs(epoch_ms(s.ts) - epoch_ms(d.ts)) <= 5000
),
t as (select city, sum(possible) as numberOfTasks from p group by city)
select c.country, sum(t.numberOfTasks)::bigint as numberOfTasks, count(*) as cities
from t join city_dim c on c.city = t.city
group by all
