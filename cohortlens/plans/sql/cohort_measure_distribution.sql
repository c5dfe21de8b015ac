-- Organisations per value of funds, clinics and services at 2021-05-02, by status cohort.
with rows_ as (
    select distinct upper(org_key) as org_key, snapshot_date, org_name, sector, segment, entry_date,
           traffic_light
    from organisation
    where snapshot_date in (date '2020-07-02', date '2020-10-02', date '2021-05-02')
),
post as (select * from rows_ where snapshot_date = date '2021-05-02' and segment = 'Focus'),
base as (
    select p.org_key, p.org_name, p.sector,
           case when p.entry_date is null then 'undefined'
                when p.entry_date < date '2020-03-01' then 'Cohort 1'
                when p.entry_date < date '2020-07-01' then 'Cohort 2'
                when p.entry_date < date '2020-10-01' then 'Cohort 3'
                else 'Cohort 4' end as cohort
    from post p
    where p.org_key in (select org_key from rows_ where snapshot_date = date '2020-07-02')
),
panel as (
select r.org_key, r.snapshot_date,
       case r.snapshot_date when date '2020-07-02' then 'Pre' when date '2020-10-02' then 'Mid'
            else 'Post' end as state,
       b.org_name, b.sector, b.cohort, r.traffic_light,
       case when r.traffic_light is null then -1 when r.traffic_light = 'Black' then 0
            when r.traffic_light = 'Red' then 1 when r.traffic_light = 'Orange' then 2
            when r.traffic_light = 'Green' then 3 end as light_id,
       count(*) over (partition by r.org_key) as snapshot_count
from rows_ r join base b using (org_key)
),
prepost as (
    select org_key, max(sector) as sector,
           max(light_id) filter (where state = 'Pre') as pre,
           max(light_id) filter (where state = 'Post') as post
    from panel group by org_key
),
sc as (
    select org_key, sector, pre, post,
           case when pre = -1 then 'no pre data' when pre > post then 'worse' when pre < post then 'better'
                when pre = post and post = 3 then 'no change green'
                when pre = post and post = 2 then 'no change orange'
                when pre = post and post = 1 then 'no change red'
                when pre = post and post = 0 then 'no change black' end as status_cohort
    from prepost
)
, cm_fund_rows as (
    select distinct upper(org_key) as org_key, fund_type, fund_id from fund
    where status = 'Active' and fund_type like 'IGF%' and snapshot_date = date '2021-05-02'
),
cm_funds as (
    select org_key, sum(n) as funds
    from (select org_key, fund_type, count(distinct fund_id) as n from cm_fund_rows group by all)
    group by all
),
cm_objs as (
    select distinct upper(org_key) as org_key, objective_id, category, objective_name, status,
           objective_count, created_on, snapshot_date
    from objective where snapshot_date = date '2021-05-02'
),
cm_clinics as (
    select org_key, sum(objective_count) as clinics from cm_objs
    where contains(lower(trim(regexp_replace(objective_name, '\s+', ' ', 'g'))), 'cashflow clinic')
      and status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
      and created_on >= cast(snapshot_date - interval 15 month as date)
    group by all
),
cm_acts as (
    select upper(org_key) as org_key, service_type, lower(trim(status)) as status, action_id
    from action
    where snapshot_date = date '2021-05-02'
      and status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
      and (start_date >= cast(snapshot_date - interval 12 month as date)
           or end_date >= cast(snapshot_date - interval 12 month as date))
),
cm_services as (
    select org_key, sum(n) as services
    from (select org_key, service_type, status, count(distinct action_id) as n from cm_acts
          where service_type is not null group by all)
    group by all
),
m as (
    select o.org_key, o.status_cohort, coalesce(f.funds, 0) as funds, coalesce(c.clinics, 0) as clinics,
           coalesce(s.services, 0) as services
    from sc o
    left join cm_funds f on f.org_key = o.org_key
    left join cm_clinics c on c.org_key = o.org_key
    left join cm_services s on s.org_key = o.org_key
    where o.status_cohort is not null
)
select 'funds' as measure, cast(funds as bigint) as value, status_cohort, count(*) as customers
from m group by all
union all select 'clinics', cast(clinics as bigint), status_cohort, count(*) from m group by all
union all select 'services', cast(services as bigint), status_cohort, count(*) from m group by all
