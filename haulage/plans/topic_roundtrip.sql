-- Every truck record once, all columns unchanged.
select distinct on ("partition", "offset") "partition", "offset", ts, record_key, truckId, mileage, available,
       location, headers
from truck_reports
