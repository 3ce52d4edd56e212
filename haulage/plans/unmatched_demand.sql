-- Demand window results with no supply result of the city within 5000 ms.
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
select d.city, d.window_start, d.ts, d.requiredFleet from d
where not exists (select 1 from s where s.city = d.city and abs(epoch_ms(s.ts) - epoch_ms(d.ts)) <= 5000)
