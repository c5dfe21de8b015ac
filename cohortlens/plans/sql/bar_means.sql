-- Mean actions and service actions per cohort, snapshot and new-entrant flag.
with org as (
    select upper(org_key) as org_key, snapshot_date, org_name, sector, segment, entry_date
    from organisation
    qualify row_number() over (partition by upper(org_key), snapshot_date order by loaded_at desc) = 1
),
base as (
    select org_key, org_name, sector, entry_date from org
    where snapshot_date = date '2021-05-02' and segment = 'Focus'
),
panel_rows as (
    select o.org_key, o.snapshot_date, b.org_name, b.sector, o.segment, b.entry_date
    from org o join base b on b.org_key = o.org_key
    where o.snapshot_date in (date '2020-07-02', date '2021-05-02')
),
acts as (
    select upper(org_key) as org_key, snapshot_date, action_id, service_type, start_date
    from action
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
      and status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
      and (start_date >= cast(snapshot_date - interval 12 month as date)
           or end_date >= cast(snapshot_date - interval 12 month as date))
),
a as (
    select r.org_key, r.snapshot_date,
           count(distinct x.action_id) as actions_all,
           count(distinct case when x.start_date > r.entry_date then x.action_id end) as actions_aftr,
           count(distinct case when x.service_type is not null then x.action_id end) as service_actions_all,
           count(distinct case when x.service_type is not null and x.start_date > r.entry_date
                               then x.action_id end) as service_actions_aftr
    from panel_rows r join acts x on x.org_key = r.org_key and x.snapshot_date = r.snapshot_date
    group by all
),
objs as (
    select distinct upper(org_key) as org_key, objective_id, category, objective_name, status,
           objective_count, created_on, snapshot_date
    from objective
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
),
o as (
    select r.org_key, r.snapshot_date,
           sum(j.objective_count) as objectives_all,
           sum(case when j.created_on > r.entry_date then j.objective_count else 0 end) as objectives_aftr
    from panel_rows r join objs j on j.org_key = r.org_key and j.snapshot_date = r.snapshot_date
    where j.status is not null and lower(trim(j.status)) not in ('withdrawn', 'on hold')
    group by all
),
f as (
    select r.org_key, r.snapshot_date, count(distinct g.fund_id) as active_funds
    from panel_rows r join fund g on upper(g.org_key) = r.org_key and g.snapshot_date = r.snapshot_date
    where g.status = 'Active' and g.fund_type like 'IGF%'
    group by all
),
p as (
    select r.org_key, r.snapshot_date, r.org_name, r.sector, r.segment, r.entry_date,
           case when r.entry_date >= date '2020-03-01' then 1 else 0 end as is_new,
           case when r.entry_date is null then 'undefined'
                when r.entry_date < date '2020-03-01' then 'Cohort 1'
                when r.entry_date < date '2020-07-01' then 'Cohort 2'
                when r.entry_date < date '2020-10-01' then 'Cohort 3'
                else 'Cohort 4' end as cohort,
           a.actions_all, a.actions_aftr, a.service_actions_all, a.service_actions_aftr,
           o.objectives_all, o.objectives_aftr, f.active_funds
    from panel_rows r
    left join a on a.org_key = r.org_key and a.snapshot_date = r.snapshot_date
    left join o on o.org_key = r.org_key and o.snapshot_date = r.snapshot_date
    left join f on f.org_key = r.org_key and f.snapshot_date = r.snapshot_date
)
select cohort, snapshot_date, is_new, count(*) as n,
       avg(coalesce(actions_all, 0)) as mean_actions, avg(coalesce(service_actions_all, 0)) as mean_service
from p group by all
