-- Approved amount per fund kind and the organisation's total active funds.
with f as (
    select distinct upper(org_key) as org_key, snapshot_date, fund_type, fund_id, amount_approved,
           case when strpos(fund_type, '-') > 0
                then substr(fund_type, strpos(fund_type, '-') + 1) end as fund_kind
    from fund
    where status = 'Active' and fund_type like 'IGF%'
),
tot as (
    select org_key, snapshot_date, count(distinct fund_id) as total_active from f group by all
)
select f.org_key, f.snapshot_date, f.fund_kind, sum(f.amount_approved) as amount, t.total_active
from f join tot t using (org_key, snapshot_date)
group by f.org_key, f.snapshot_date, f.fund_kind, t.total_active
