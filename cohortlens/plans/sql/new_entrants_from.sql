-- Organisations entering Focus after 2020-03-01 from the Grow segment.
select distinct upper(org_key) as org_key, trim(org_name) as org_name, entry_date, sector
from organisation
where snapshot_date = (select max(snapshot_date) from organisation) and segment = 'Focus'
  and prev_segment = 'Grow' and entry_date > date '2020-03-01'
