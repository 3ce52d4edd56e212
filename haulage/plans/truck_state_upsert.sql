-- Latest report per truck: greatest ts, ties to greater partition then offset.
with r as (
  select distinct on ("partition", "offset") "partition", "offset", ts, truckId, available, mileage,
         location.city as city, location.country as country
  from truck_reports where truckId is not null
)
select truckId, max(ts) as ts,
       arg_max_null(available, (ts, "partition", "offset")) as available,
       arg_max_null(mileage, (ts, "partition", "offset")) as mileage,
       arg_max_null(city, (ts, "partition", "offset")) as city,
       arg_max_null(country, (ts, "partition", "offset")) as country,
       arg_max("partition", (ts, "partition", "offset")) as "partition",
       arg_max("offset", (ts, "partition", "offset")) as "offset"
from r group by truckId
