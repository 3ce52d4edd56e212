-- Window supply of dimension cities rolled up to their countries.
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
)
select c.country, s.window_start, sum(s.fleetSize)::bigint as fleetSize, count(*) as cities
from s join city_dim c on c.city = s.city
group by all
