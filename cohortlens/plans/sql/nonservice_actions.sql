-- Distinct recent live actions without a service type per (org, snapshot).
select upper(org_key) as org_key, snapshot_date, count(distinct action_id) as nonservice_actions
from action
where snapshot_date in (date '2020-07-02', date '2021-05-02')
  and service_type is null
  and status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
  and (start_date >= cast(snapshot_date - interval 12 month as date)
       or end_date >= cast(snapshot_date - interval 12 month as date))
group by all
