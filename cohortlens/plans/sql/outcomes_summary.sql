-- Completed Deal/IGO outcomes per (org, snapshot) over a 36-month look-back.
with org as (
    select upper(org_key) as org_key, snapshot_date, entry_date
    from organisation
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
    qualify row_number() over (partition by upper(org_key), snapshot_date order by loaded_at desc) = 1
),
outs as (
    select distinct upper(org_key) as org_key, outcome_id, stage, status, amount, outcome_count,
           approval_date, created_date, market, snapshot_date, loaded_at
    from outcome
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
      and status = 'Complete' and stage in ('Deal', 'IGO')
      and (approval_date >= cast(snapshot_date - interval 36 month as date)
           or created_date >= cast(snapshot_date - interval 36 month as date))
),
t as (
    select x.*, coalesce(x.approval_date > o.entry_date, false) as aftr
    from outs x left join org o on o.org_key = x.org_key and o.snapshot_date = x.snapshot_date
)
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
from t
group by all
