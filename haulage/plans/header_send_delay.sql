-- Producer send time (first Timestamp header, ISO-8601 UTC) minus event time, per topic partition.
with env as (
  select distinct on ("partition", "offset") 'truck_reports' as topic, "partition", "offset", ts, headers from truck_reports
  union all
  select distinct on ("partition", "offset") 'task_records', "partition", "offset", ts, headers from task_records
),
h as (
  select topic, "partition", ts,
         try(decode(list_filter(headers, lambda x: x.key = 'Timestamp')[1].value)) as txt
  from env
),
p as (
  select topic, "partition", ts,
         regexp_extract(txt, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z$', 1) as whole,
         regexp_extract(txt, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z$', 2) as frac,
         regexp_matches(txt, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?Z$') as ok
  from h
),
d as (
  select topic, "partition",
         epoch_us(try_strptime(whole, '%Y-%m-%dT%H:%M:%S')) + cast(substr(rpad(frac, 6, '0'), 1, 6) as bigint)
           - epoch_us(ts) as delay_us
  from p where ok
)
select topic, "partition", count(*) as records, min(delay_us) as min_delay_us, max(delay_us) as max_delay_us,
       avg(delay_us) as avg_delay_us
from d where delay_us is not null group by all
