-- Per dimension country and UTC hour: available reports, those in supply windows with a demand result of the city within 5000 ms, and the share.
with supply as (
  select distinct on ("partition", "offset") ts, location.city as city
  from truck_reports where available and location.city is not null
), demand as (
  select distinct on ("partition", "offset") ts, city from task_records where city is not null
), s as (
  select city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start, count(*) as fleetSize, max(ts) as ts
  from supply group by all
), d as (
  select city, max(ts) as ts from demand group by city, epoch_ms(ts) // 10000
), flagged as (
  select s.*, exists (
    select 1 from d where d.city = s.city and abs(epoch_ms(d.ts) - epoch_ms(s.ts)) <= 5000
  ) as used
  from s
)
select c.country, timezone('UTC', date_trunc('hour', timezone('UTC', f.window_start))) as hour_start,
       sum(f.fleetSize)::bigint as supply_records,
       sum(case when f.used then f.fleetSize else 0 end)::bigint as used_records,
       sum(case when f.used then f.fleetSize else 0 end)::double / sum(f.fleetSize) as used_share
from flagged f join city_dim c on c.city = f.city
group by all
