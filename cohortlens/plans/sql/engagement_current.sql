-- Current engagement of organisations in Focus at the latest snapshot, since 2020-03-01.
with s as (select max(snapshot_date) as d from organisation),
org as (
    select upper(org_key) as org_key, snapshot_date, org_name, sector, segment, entry_date
    from organisation where snapshot_date = (select d from s)
    qualify row_number() over (partition by upper(org_key), snapshot_date order by loaded_at desc) = 1
),
base as (select * from org where segment = 'Focus'),
a as (
    select upper(org_key) as org_key, count(distinct action_id) as actions_since,
           count(distinct case when service_type is not null then action_id end) as service_actions_since
    from action
    where snapshot_date = (select d from s) and start_date >= date '2020-03-01'
      and status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
    group by 1
),
o as (
    select org_key, sum(objective_count) as objectives_since from (
        select distinct upper(org_key) as org_key, objective_id, category, objective_name, status,
               objective_count, created_on, snapshot_date
        from objective where snapshot_date = (select d from s))
    where created_on >= date '2020-03-01'
      and status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
    group by 1
),
f as (
    select upper(org_key) as org_key, count(distinct fund_id) as active_funds
    from fund where snapshot_date = (select d from s) and status = 'Active' and fund_type like 'IGF%'
    group by 1
),
d as (
    select org_key, outcome_id, stage, sum(amount) as amount from (
        select distinct upper(org_key) as org_key, outcome_id, stage, status, amount, outcome_count,
               approval_date, created_date, market, snapshot_date, loaded_at
        from outcome where snapshot_date = (select d from s))
    where status = 'Complete' and stage in ('Deal', 'IGO') and approval_date >= date '2020-03-01'
    group by all
),
dd as (
    select org_key, count(*) filter (where stage = 'Deal') as deals,
           count(*) filter (where stage = 'IGO') as igos,
           sum(amount) filter (where stage = 'Deal') as deal_amount
    from d group by 1
)
select b.org_key, b.org_name, b.sector, b.entry_date,
       case when b.entry_date >= date '2020-03-01' then 1 else 0 end as is_new,
       case when b.entry_date is null then 'undefined'
            when b.entry_date < date '2020-03-01' then 'Cohort 1'
            when b.entry_date < date '2020-07-01' then 'Cohort 2'
            when b.entry_date < date '2020-10-01' then 'Cohort 3'
            else 'Cohort 4' end as cohort,
       coalesce(a.actions_since, 0) as actions_since,
       coalesce(a.service_actions_since, 0) as service_actions_since,
       coalesce(o.objectives_since, 0) as objectives_since,
       coalesce(f.active_funds, 0) as active_funds,
       coalesce(dd.deals, 0) as deals, coalesce(dd.igos, 0) as igos, dd.deal_amount
from base b
left join a using (org_key) left join o using (org_key) left join f using (org_key)
left join dd using (org_key)
