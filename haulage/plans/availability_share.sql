-- Per city and window: reports, available, unknown availability and the share available.
with r as (
  select distinct on ("partition", "offset") "partition", "offset", ts, location.city as city, available
  from truck_reports where location.city is not null
)
select city, to_timestamp((epoch_ms(ts) // 10000) * 10) as window_start, count(*) as reports,
       count(*) filter (where available)::bigint as available,
       count(*) filter (where available is null)::bigint as unknown,
       (count(*) filter (where available))::double / count(*) as share
from r group by all
