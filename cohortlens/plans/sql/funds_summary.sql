-- Active IGF funds and their approved amount per (org, snapshot, fund type).
with f as (
    select distinct upper(org_key) as org_key, snapshot_date, fund_type, fund_id, amount_approved
    from fund
    where status = 'Active' and fund_type like 'IGF%'
)
select org_key, snapshot_date, fund_type, count(distinct fund_id) as active_funds,
       sum(amount_approved) as amount
from f
group by all
