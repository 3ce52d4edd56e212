-- City windows closed on both inputs where tasks outnumber available trucks.
with supply as (
  select distinct on ("partition", "offset") ts, location.city as city from truck_reports
  where available and location.city is not null
), demand as (
  select distinct on ("partition", "offset") ts, city from task_records where city is not null
), u as (
  select city, (epoch_ms(ts) // 10000) * 10000 as w, 1 as s, 0 as d from supply
  union all select city, (epoch_ms(ts) // 10000) * 10000, 0, 1 from demand
), c as (
  select city, w, sum(s)::bigint as fleetSize, sum(d)::bigint as requiredFleet from u group by all
)
select city, to_timestamp(w / 1000) as window_start, fleetSize, requiredFleet, requiredFleet - fleetSize as gap
from c
where requiredFleet > fleetSize
  and w + 10010 <= (select epoch_ms(max(ts)) from supply)
  and w + 10010 <= (select epoch_ms(max(ts)) from demand)
