-- Per topic partition: landed rows, records, copies, offsets, gaps, ts range and disorder.
with env as (
  select 'truck_reports' as topic, "partition", "offset", ts from truck_reports
  union all select 'task_records', "partition", "offset", ts from task_records
  union all select 'position_feed', "partition", "offset", ts from position_feed
  union all select 'status_frames', "partition", "offset", ts from status_frames
),
landed as (select topic, "partition", count(*) as rows from env group by all),
recs as (select distinct on (topic, "partition", "offset") * from env),
m as (
  select *, max(ts) over (partition by topic, "partition" order by "offset"
                          rows between unbounded preceding and 1 preceding) as prior_max
  from recs
),
per as (
  select topic, "partition", count(*) as records, min("offset") as first_offset, max("offset") as last_offset,
         min(ts) as min_ts, max(ts) as max_ts, count(*) filter (where ts < prior_max) as out_of_order
  from m group by all
)
select per.topic, per."partition", rows, records, rows - records as relanded, first_offset, last_offset,
       last_offset - first_offset + 1 - records as missing_offsets, min_ts, max_ts, out_of_order
from per join landed on per.topic = landed.topic and per."partition" = landed."partition"
