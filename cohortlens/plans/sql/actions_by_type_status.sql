-- Distinct recent live actions per (org, service type, snapshot, status).
with org as (
    select upper(org_key) as org_key, snapshot_date, entry_date
    from organisation
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
    qualify row_number() over (partition by upper(org_key), snapshot_date order by loaded_at desc) = 1
),
act as (
    select upper(org_key) as org_key, service_type, snapshot_date,
           lower(trim(status)) as status, action_id, start_date
    from action
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
      and status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
      and (start_date >= cast(snapshot_date - interval 12 month as date)
           or end_date >= cast(snapshot_date - interval 12 month as date))
)
select a.org_key, a.service_type, a.snapshot_date, a.status,
       count(distinct a.action_id) as actions_all,
       count(distinct case when a.start_date > o.entry_date then a.action_id end) as actions_aftr
from act a
left join org o on o.org_key = a.org_key and o.snapshot_date = a.snapshot_date
group by all
