-- Per city and UTC hour: supply and demand records and windows, pairs and servable tasks.
with supply as (
  select distinct on ("partition", "offset") ts, location.city as city
  from truck_reports where available and location.city is not null
), demand as (
  select distinct on ("partition", "offset") ts, city from task_records where city is not null
), s as (
  select city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start, count(*) as n, max(ts) as ts
  from supply group by all
), d as (
  select city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start, count(*) as n, max(ts) as ts
  from demand group by all
), p as (
  select s.city, greatest(s.ts, d.ts) as ts, least(s.n, d.n) as possible
  from s join d on s.city = d.city and abs(epoch_ms(s.ts) - epoch_ms(d.ts)) <= 5000
), u as (
  select city, window_start as t, n as supply_records, 1 as supply_windows, 0 as demand_records,
         0 as demand_windows, 0 as pairs, 0 as servable_tasks from s
  union all select city, window_start, 0, 0, n, 1, 0, 0 from d
  union all select city, ts, 0, 0, 0, 0, 1, possible from p
)
select city, timezone('UTC', date_trunc('hour', timezone('UTC', t))) as hour_start,
       sum(supply_records)::bigint as supply_records, sum(supply_windows)::bigint as supply_windows,
       sum(demand_records)::bigint as demand_records, sum(demand_windows)::bigint as demand_windows,
       sum(pairs)::bigint as pairs, sum(servable_tasks)::bigint as servable_tasks
from u group by all
