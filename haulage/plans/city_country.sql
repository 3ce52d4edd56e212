-- Each report's dimension country (exact city match) next to the country it sent.
with r as (
  select distinct on ("partition", "offset") "partition", "offset",
         location.city as city, location.country as sent_country
  from truck_reports where location.city is not null
)
select r."partition", r."offset", r.city, c.country, r.sent_country
from r left join city_dim c on c.city = r.city
