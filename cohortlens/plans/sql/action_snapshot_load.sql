-- Clean action rows: one per (action_id, snapshot_date), the latest load winning.
select action_id, snapshot_date, upper(org_key) as org_key, plan_key, trim(market) as market,
       action_type, service_type, status, lower(trim(status)) as status_norm, start_date, end_date,
       loaded_at
from action
where action_id is not null and org_key is not null and snapshot_date is not null
qualify row_number() over (partition by action_id, snapshot_date order by loaded_at desc) = 1
