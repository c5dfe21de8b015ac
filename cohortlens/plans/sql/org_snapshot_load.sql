-- Clean organisation rows: one per (upper-cased org_key, snapshot_date), the latest load winning.
select upper(org_key) as org_key, snapshot_date, trim(org_name) as org_name, sector, segment,
       prev_segment, entry_date, age_months, manager, traffic_light,
       regexp_replace(covid_update, '\r\n|\r|\n', ' ', 'g') as covid_update, loaded_at
from organisation
where org_key is not null and snapshot_date is not null
qualify row_number() over (partition by upper(org_key), snapshot_date order by loaded_at desc) = 1
