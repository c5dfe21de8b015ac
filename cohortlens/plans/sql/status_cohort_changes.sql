-- Mean use of support before and after per traffic-light change cohort, zeros included.
-- uses status_cohort, service_action_wide, nonservice_actions, objectives_category, funds_summary
with used as (
    select distinct org_key, snapshot_date, 'services' as measure, service_total as used from service_action_wide
    union all select org_key, snapshot_date, 'other actions', nonservice_actions from nonservice_actions
    union all select org_key, snapshot_date, 'clinics', obj_all from objectives_category
    union all select org_key, snapshot_date, 'fund amount', sum(amount) from funds_summary group by all
),
grid as (
    select c.status_cohort, m.measure,
           coalesce((select sum(used) from used u where u.org_key = c.org_key and u.measure = m.measure
                       and u.snapshot_date = date '2020-07-02'), 0) as pre,
           coalesce((select sum(used) from used u where u.org_key = c.org_key and u.measure = m.measure
                       and u.snapshot_date = date '2021-05-02'), 0) as post
    from status_cohort c cross join (select unnest(['services', 'other actions', 'clinics', 'fund amount']) as measure) m
    where c.status_cohort is not null
)
select status_cohort, measure, count(*) as customers, avg(pre) as mean_pre, avg(post) as mean_post,
       avg(post - pre) as mean_change
from grid group by all
