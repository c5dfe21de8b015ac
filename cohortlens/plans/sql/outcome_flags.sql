-- Completed deals and investment outcomes of focus organisations per stage and fiscal year.
with s as (select max(snapshot_date) as d from organisation),
focus as (
    select distinct upper(org_key) as org_key from organisation
    where snapshot_date = (select d from s) and segment = 'Focus'
)
select stage,
       cast(year(approval_date) + case when month(approval_date) >= 7 then 1 else 0 end as integer) as outcome_year,
       count(distinct upper(org_key)) as customers, count(distinct outcome_id) as outcomes
from outcome
where snapshot_date = (select d from s) and status = 'Complete' and stage in ('Deal', 'IGO')
  and approval_date is not null and upper(org_key) in (select org_key from focus)
group by all
