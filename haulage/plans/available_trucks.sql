-- Available truck reports per city and 10 s window over the whole history.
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
select city, window_start, window_start + interval 10 second as window_end, fleetSize, country, ts from s
