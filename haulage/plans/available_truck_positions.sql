-- Available reports with the truck's last position at or before them.
with r as (
  select distinct on ("partition", "offset") "partition", "offset", ts, value from position_feed
),
j as (
  select *, case when json_valid(value) then value end as jv from r
),
o as (
  select *, coalesce(json_type(jv) = 'OBJECT', false) as obj from j
),
f as (
  select "partition", "offset", ts,
         case when obj and json_type(jv, '$.truckId') = 'VARCHAR' then jv->>'$.truckId' end as truckId,
         case when obj and json_type(jv, '$.location') = 'VARCHAR' then string_split(jv->>'$.location', ',') end as parts
  from o
),
n as (
  select *, regexp_replace(parts[1], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') as lat_txt,
            regexp_replace(parts[2], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') as lon_txt
  from f where truckId is not null and truckId <> '' and len(parts) = 2
),
positions as (
  select "partition", "offset", ts, truckId, cast(lat_txt as double) as latitude, cast(lon_txt as double) as longitude
  from n
  where regexp_matches(lat_txt, '^-?[0-9]+(\.[0-9]+)?$') and regexp_matches(lon_txt, '^-?[0-9]+(\.[0-9]+)?$')
    and abs(cast(lat_txt as double)) <= 90 and abs(cast(lon_txt as double)) <= 180
),
reports as (
  select distinct on ("partition", "offset") "partition", "offset", ts, truckId, location.city as city
  from truck_reports where available and truckId is not null
)
select a."partition", a."offset", a.ts, a.truckId, a.city, p.ts as position_ts, p.latitude, p.longitude
from reports a
left join lateral (
  select * from positions p where p.truckId = a.truckId and p.ts <= a.ts
  order by p.ts desc, p."partition" desc, p."offset" desc limit 1
) p on true
