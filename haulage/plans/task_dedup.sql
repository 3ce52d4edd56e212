-- Each task once: its earliest record (ts, partition, offset) and the number of copies.
with r as (
  select distinct on ("partition", "offset") "partition", "offset", ts, taskId, city
  from task_records where taskId is not null
)
select taskId, arg_min_null(city, (ts, "partition", "offset")) as city, min(ts) as ts,
       arg_min("partition", (ts, "partition", "offset")) as "partition",
       arg_min("offset", (ts, "partition", "offset")) as "offset", count(*) as copies
from r group by taskId
