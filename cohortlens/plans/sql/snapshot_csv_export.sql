-- The organisation rows of 2021-05-02 as read back from the CSV export: copies once, keys
-- upper-cased, line breaks as spaces and empty text as null.
select distinct upper(org_key) as org_key, snapshot_date,
       nullif(regexp_replace(org_name, '\r\n|\r|\n', ' ', 'g'), '') as org_name,
       nullif(regexp_replace(sector, '\r\n|\r|\n', ' ', 'g'), '') as sector,
       nullif(regexp_replace(segment, '\r\n|\r|\n', ' ', 'g'), '') as segment,
       nullif(regexp_replace(prev_segment, '\r\n|\r|\n', ' ', 'g'), '') as prev_segment,
       entry_date, age_months,
       nullif(regexp_replace(traffic_light, '\r\n|\r|\n', ' ', 'g'), '') as traffic_light,
       nullif(regexp_replace(covid_update, '\r\n|\r|\n', ' ', 'g'), '') as covid_update
from organisation
where snapshot_date = date '2021-05-02'
