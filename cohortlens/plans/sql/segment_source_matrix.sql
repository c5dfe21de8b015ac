-- Focus organisations per previous segment and snapshot.
select prev_segment, snapshot_date, count(distinct upper(org_key)) as customers
from organisation
where segment = 'Focus' and prev_segment is not null
group by all
