-- Focus organisations at the latest snapshot per sector, new entrants and existing.
select sector, case when entry_date >= date '2020-03-01' then 1 else 0 end as is_new,
       count(distinct upper(org_key)) as customers
from organisation
where snapshot_date = (select max(snapshot_date) from organisation) and segment = 'Focus'
group by all
