-- Rows passing each stage of the batch dispatch flow.
with tr as (select distinct on ("partition", "offset") * from truck_reports),
ta as (select distinct on ("partition", "offset") * from task_records),
supply as (select * from tr where available and location.city is not null),
demand as (select * from ta where city is not null),
s as (select location.city as city, (epoch_ms(ts) // 10000) as w, max(ts) as ts from supply group by all),
d as (select city, (epoch_ms(ts) // 10000) as w, max(ts) as ts from demand group by all),
p as (select s.city from s join d on s.city = d.city and abs(epoch_ms(s.ts) - epoch_ms(d.ts)) <= 5000)
select 'status_records' as stage, count(*) as rows from tr
union all select 'supply_records', count(*) from supply
union all select 'supply_windows', count(*) from s
union all select 'task_records', count(*) from ta
union all select 'demand_records', count(*) from demand
union all select 'demand_windows', count(*) from d
union all select 'pairs', count(*) from p
union all select 'totals', count(distinct city) from p
