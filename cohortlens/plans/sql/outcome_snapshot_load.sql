-- Clean outcome rows: one per (outcome_id, snapshot_date), the latest load winning.
select outcome_id, snapshot_date, upper(org_key) as org_key, stage, status, amount, outcome_count,
       approval_date, created_date, trim(market) as market, loaded_at
from outcome
where outcome_id is not null and org_key is not null and snapshot_date is not null
qualify row_number() over (partition by outcome_id, snapshot_date order by loaded_at desc) = 1
