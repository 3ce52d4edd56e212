-- Available truck reports, one per record, keyed by the city of their location.
select distinct on ("partition", "offset") "partition", "offset", ts, truckId, mileage,
       location.city as city, location.country as country
from truck_reports
where available
