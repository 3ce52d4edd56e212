-- Successive reports of a truck in one city and availability, as intervals.
with reports as (
  select r.* exclude (location), c.city
  from (select distinct on ("partition", "offset") * from truck_reports) r
  join city_dim c on c.city = upper(regexp_replace(r.location.city, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  where r.truckId is not null and r.mileage is not null and r.available is not null and r.location.country is not null
    and regexp_replace(r.truckId, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
    and not isnan(r.mileage) and not isinf(r.mileage) and r.mileage >= 0
),
counted as (
  select distinct on (truckId, ts) truckId, ts, city, available
  from reports order by truckId, ts, "partition" desc, "offset" desc
),
marked as (
  select *, (city, available) is distinct from (lag(city) over w, lag(available) over w) as changed
  from counted window w as (partition by truckId order by ts)
),
runs as (
  select *, sum(changed::int) over (partition by truckId order by ts) as run from marked
),
intervals as (
  select truckId, any_value(city) as city, any_value(available) as available, min(ts) as valid_from, count(*) as reports
  from runs group by truckId, run
)
select truckId, city, available, valid_from,
       lead(valid_from) over (partition by truckId order by valid_from) as valid_to, reports
from intervals
