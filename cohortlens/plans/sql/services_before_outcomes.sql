-- Services used in the year before completed deals and investment outcomes.
with latest as (select max(snapshot_date) as s from outcome),
outs as (
    select distinct upper(org_key) as org_key, outcome_id, stage, approval_date from outcome, latest
    where snapshot_date = s and status = 'Complete' and stage in ('Deal', 'IGO') and approval_date is not null
),
acts as (
    select distinct upper(org_key) as org_key, service_type, start_date from action, latest
    where snapshot_date = s and service_type is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
),
before as (
    select o.org_key, o.outcome_id, o.stage, a.service_type, min(o.approval_date - a.start_date) as days
    from outs o left join acts a on a.org_key = o.org_key and a.start_date < o.approval_date
        and a.start_date >= cast(o.approval_date - interval 12 month as date)
    group by all
)
select b.stage, b.service_type, count(distinct b.outcome_id) as outcomes, count(distinct b.org_key) as organisations,
       count(distinct b.outcome_id) / any_value(t.total) as share, avg(b.days) as mean_days
from before b join (select stage, count(distinct outcome_id) as total from outs group by all) t on t.stage = b.stage
group by b.stage, b.service_type
