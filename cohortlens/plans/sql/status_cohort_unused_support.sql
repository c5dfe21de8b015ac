-- Support that organisations of each traffic-light change cohort did not use.
-- uses status_cohort, service_action_wide, nonservice_actions, objectives_category, funds_summary
with org as (select org_key, status_cohort from status_cohort where status_cohort is not null),
used as (
    select org_key, 'service' as kind, service_type, actions as used from service_action_wide
    where snapshot_date = date '2021-05-02'
    union all select org_key, 'other actions', null, nonservice_actions from nonservice_actions where snapshot_date = date '2021-05-02'
    union all select org_key, 'clinics', null, obj_all from objectives_category where snapshot_date = date '2021-05-02'
    union all select org_key, 'funds', null, sum(active_funds) from funds_summary where snapshot_date = date '2021-05-02' group by all
),
items as (
    select status_cohort, 'service' as kind, service_type,
           row_number() over (partition by status_cohort order by sum(used) desc, service_type) as service_rank
    from used join org using (org_key) where kind = 'service' group by status_cohort, service_type
    qualify service_rank <= 5
    union all
    select status_cohort, unnest(['clinics', 'funds', 'other actions']), null, null from (select distinct status_cohort from org)
),
grid as (
    select o.status_cohort, o.org_key, i.kind, i.service_type, i.service_rank, coalesce(u.used, 0) as used
    from org o join items i on i.status_cohort = o.status_cohort
    left join used u on u.org_key = o.org_key and u.kind = i.kind and u.service_type is not distinct from i.service_type
)
select *, used = 0 as unused, count(*) filter (where used = 0) over (partition by org_key) as unused_items from grid
