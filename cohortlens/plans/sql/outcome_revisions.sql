-- Reported outcomes per fiscal year and snapshot, and their changes since the previous one.
with dates as (
    select snapshot_date, lag(snapshot_date) over (order by snapshot_date) as earlier from (select distinct snapshot_date from outcome)
),
reported as (
    select distinct outcome_id, snapshot_date, amount, year(approval_date) + (month(approval_date) >= 7)::int as outcome_year
    from outcome where status = 'Complete' and stage in ('Deal', 'IGO') and approval_date is not null
),
pairs as (
    select d.snapshot_date, d.earlier, y.outcome_year, n.outcome_id as now_id, n.amount as now_amount, b.outcome_id as then_id, b.amount as then_amount
    from dates d cross join (select distinct outcome_year from reported) y
    left join lateral (select * from reported r where r.snapshot_date = d.snapshot_date and r.outcome_year = y.outcome_year) n on true
    left join reported b on b.snapshot_date = d.earlier and b.outcome_year = y.outcome_year and b.outcome_id = n.outcome_id
    union all
    select d.snapshot_date, d.earlier, b.outcome_year, null, null, b.outcome_id, b.amount
    from dates d join reported b on b.snapshot_date = d.earlier
    where not exists (select 1 from reported r where r.snapshot_date = d.snapshot_date and r.outcome_year = b.outcome_year
                        and r.outcome_id = b.outcome_id)
)
select outcome_year, snapshot_date, count(now_id) as outcomes, coalesce(sum(now_amount), 0) as amount,
       case when max(earlier) is not null then count(*) filter (where now_id is not null and then_id is null) end as added,
       case when max(earlier) is not null then count(*) filter (where now_id is null and then_id is not null) end as dropped,
       case when max(earlier) is not null then
           count(*) filter (where now_id is not null and then_id is not null and now_amount is distinct from then_amount) end as revised,
       case when max(earlier) is not null then coalesce(sum(now_amount), 0) - coalesce(sum(then_amount), 0) end as amount_change
from pairs group by all
