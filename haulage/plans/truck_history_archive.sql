-- Archived clean truck statuses with their UTC event date.
with r as (
  select distinct on ("partition", "offset") "partition", "offset", ts, truckId, mileage, available,
         location, location.city as raw_city, location.country as sent_country
  from truck_reports
)
select r."partition", r."offset", r.ts, r.truckId, r.mileage, r.available, c.city, c.country,
       cast(timezone('UTC', r.ts) as date) as event_date
from r join city_dim c
  on c.city = upper(regexp_replace(r.raw_city, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
where r.truckId is not null and r.mileage is not null and r.available is not null and r.location is not null
  and r.raw_city is not null and r.sent_country is not null
  and regexp_replace(r.truckId, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
  and not isnan(r.mileage) and not isinf(r.mileage) and r.mileage >= 0
