-- One row per organisation at both snapshots with measures before and after.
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
panel as (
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
),
abts_org as (
    select upper(org_key) as org_key, snapshot_date, entry_date
    from organisation
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
    qualify row_number() over (partition by upper(org_key), snapshot_date order by loaded_at desc) = 1
),
abts_act as (
    select upper(org_key) as org_key, service_type, snapshot_date,
           lower(trim(status)) as status, action_id, start_date
    from action
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
      and status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
      and (start_date >= cast(snapshot_date - interval 12 month as date)
           or end_date >= cast(snapshot_date - interval 12 month as date))
),
abts as (
select a.org_key, a.service_type, a.snapshot_date, a.status,
       count(distinct a.action_id) as actions_all,
       count(distinct case when a.start_date > o.entry_date then a.action_id end) as actions_aftr
from abts_act a
left join abts_org o on o.org_key = a.org_key and o.snapshot_date = a.snapshot_date
group by all
),
outs_org as (
    select upper(org_key) as org_key, snapshot_date, entry_date
    from organisation
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
    qualify row_number() over (partition by upper(org_key), snapshot_date order by loaded_at desc) = 1
),
outs_rows as (
    select distinct upper(org_key) as org_key, outcome_id, stage, status, amount, outcome_count,
           approval_date, created_date, market, snapshot_date, loaded_at
    from outcome
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
      and status = 'Complete' and stage in ('Deal', 'IGO')
      and (approval_date >= cast(snapshot_date - interval 36 month as date)
           or created_date >= cast(snapshot_date - interval 36 month as date))
),
outs_t as (
    select x.*, coalesce(x.approval_date > o.entry_date, false) as aftr
    from outs_rows x left join outs_org o on o.org_key = x.org_key and o.snapshot_date = x.snapshot_date
),
outs_sum as (
select org_key, snapshot_date,
       sum(amount) as amount_all,
       sum(case when aftr then amount else 0 end) as amount_aftr,
       cast(sum(outcome_count) as bigint) as outcome_all,
       cast(sum(case when aftr then outcome_count else 0 end) as bigint) as outcome_aftr,
       count(*) filter (where stage = 'Deal') as deals_all,
       count(*) filter (where stage = 'Deal' and aftr) as deals_aftr,
       count(*) filter (where stage = 'IGO') as igos_all,
       count(*) filter (where stage = 'IGO' and aftr) as igos_aftr,
       count(*) filter (where stage = 'Introduction') as intro_all,
       count(*) filter (where stage = 'Introduction' and aftr) as intro_aftr,
       count(*) filter (where stage = 'Lead') as leads_all,
       count(*) filter (where stage = 'Lead' and aftr) as leads_aftr
from outs_t
group by all
),
funds_rows as (
    select distinct upper(org_key) as org_key, snapshot_date, fund_type, fund_id, amount_approved
    from fund
    where status = 'Active' and fund_type like 'IGF%'
),
funds_sum as (
select org_key, snapshot_date, fund_type, count(distinct fund_id) as active_funds,
       sum(amount_approved) as amount
from funds_rows
group by all
),
st as (
    select org_key, snapshot_date,
           sum(actions_all) filter (where status in ('proposed', 'agreed')) as active,
           sum(actions_all) filter (where status = 'complete') as complete
    from abts group by all
),
sv as (
    select org_key, snapshot_date, sum(actions_all) as service_total
    from abts where service_type is not null group by all
),
fd as (
    select org_key, snapshot_date, sum(amount) as fund_amount
    from funds_sum where snapshot_date in (date '2020-07-02', date '2021-05-02') group by all
),
features as (
    select p.org_key, p.snapshot_date, p.org_name, p.sector, p.entry_date, p.cohort,
           coalesce(p.actions_all, 0) as actions_all, coalesce(p.actions_aftr, 0) as actions_aftr,
           coalesce(p.service_actions_all, 0) as service_actions_all,
           coalesce(p.objectives_all, 0) as objectives_all,
           coalesce(p.active_funds, 0) as active_funds,
           coalesce(st.active, 0) as active, coalesce(st.complete, 0) as complete,
           coalesce(sv.service_total, 0) as service_total,
           coalesce(os.outcome_all, 0) as outcome_all, coalesce(os.deals_all, 0) as deals_all,
           coalesce(os.amount_all, 0) as amount_all, coalesce(fd.fund_amount, 0) as fund_amount,
           count(*) over (partition by p.org_key) as snapshot_count
    from panel p
    left join st on st.org_key = p.org_key and st.snapshot_date = p.snapshot_date
    left join sv on sv.org_key = p.org_key and sv.snapshot_date = p.snapshot_date
    left join outs_sum os on os.org_key = p.org_key and os.snapshot_date = p.snapshot_date
    left join fd on fd.org_key = p.org_key and fd.snapshot_date = p.snapshot_date
),
both_rows as (
    select org_key, snapshot_date, actions_all,
           case when actions_all < 4 then 0 when actions_all < 12 then 1 else 2 end as cluster
    from features where snapshot_count = 2
),
labelled as (
    select *, case cluster when 0 then 'Low' when 1 then 'Medium' else 'High' end as cluster_label
    from both_rows
),
clusters as (
    select l.org_key, l.snapshot_date, l.actions_all,
           case when l.snapshot_date = date '2020-07-02' then
               (count(*) filter (where p2.actions_all < l.actions_all)
                + (count(*) filter (where p2.actions_all = l.actions_all) + 1) / 2.0)
               / count(*) * 100 end as pct_rank,
           l.cluster, l.cluster_label
    from labelled l
    left join labelled p2 on p2.snapshot_date = date '2020-07-02' and l.snapshot_date = date '2020-07-02'
    group by l.org_key, l.snapshot_date, l.actions_all, l.cluster, l.cluster_label
),
pairs as (
    select org_key,
           max(cluster) filter (where snapshot_date = date '2020-07-02') as c_prev,
           max(cluster) filter (where snapshot_date = date '2021-05-02') as c_aftr,
           max(cluster_label) filter (where snapshot_date = date '2020-07-02') as cluster_prev,
           max(cluster_label) filter (where snapshot_date = date '2021-05-02') as cluster_aftr
    from labelled group by org_key
),
wide as (
    select f.org_key,
           max(f.org_name) filter (where f.snapshot_date = date '2021-05-02') as org_name,
           max(f.sector) filter (where f.snapshot_date = date '2021-05-02') as sector,
           max(f.entry_date) filter (where f.snapshot_date = date '2021-05-02') as entry_date,
           max(f.cohort) filter (where f.snapshot_date = date '2021-05-02') as cohort,
           max(actions_all) filter (where f.snapshot_date = date '2020-07-02') as actions_all_prev, max(actions_all) filter (where f.snapshot_date = date '2021-05-02') as actions_all_aftr,
           max(service_actions_all) filter (where f.snapshot_date = date '2020-07-02') as service_actions_all_prev, max(service_actions_all) filter (where f.snapshot_date = date '2021-05-02') as service_actions_all_aftr,
           max(objectives_all) filter (where f.snapshot_date = date '2020-07-02') as objectives_all_prev, max(objectives_all) filter (where f.snapshot_date = date '2021-05-02') as objectives_all_aftr,
           max(active_funds) filter (where f.snapshot_date = date '2020-07-02') as active_funds_prev, max(active_funds) filter (where f.snapshot_date = date '2021-05-02') as active_funds_aftr,
           max(outcome_all) filter (where f.snapshot_date = date '2020-07-02') as outcome_all_prev, max(outcome_all) filter (where f.snapshot_date = date '2021-05-02') as outcome_all_aftr
    from features f where f.snapshot_count = 2 group by f.org_key
),
wide_g as (
    select w.*, left(p.cluster_prev, 1) || left(p.cluster_aftr, 1) as change_code,
           case when outcome_all_prev = 0 and outcome_all_aftr = 0 then -9999.0
                when outcome_all_prev = 0 and outcome_all_aftr > 0 then 9999.0
                when outcome_all_prev = 0 then null
                else (outcome_all_aftr - outcome_all_prev) * 100.0 / outcome_all_prev end as growth_pct
    from wide w join pairs p using (org_key)
),
before_after as (
    select *, case when growth_pct = 9999 then '1st time'
                   when growth_pct = -9999 then 'never had at all'
                   when growth_pct > -9999 and growth_pct < 0 then 'decreasing'
                   when growth_pct = 0 then 'no change'
                   when growth_pct > 0 and growth_pct < 999 then 'increasing' end as growth_cohort
    from wide_g
)
select org_key, org_name, sector, entry_date, cohort, change_code,
       actions_all_prev, actions_all_aftr, service_actions_all_prev, service_actions_all_aftr,
       objectives_all_prev, objectives_all_aftr, active_funds_prev, active_funds_aftr,
       outcome_all_prev, outcome_all_aftr, growth_pct, growth_cohort
from before_after
