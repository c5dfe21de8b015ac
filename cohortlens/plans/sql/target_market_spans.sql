-- Target-market spans per (org, market, start) with their months.
select upper(org_key) as org_key, trim(market) as market, tm_start, max(tm_end) as tm_end,
       min(snapshot_date) as first_seen, max(snapshot_date) as last_seen,
       cast(date_trunc('month', tm_start) as date) as start_month,
       cast(date_trunc('month', max(tm_end)) as date) as end_month
from customer_market where tm_start is not null
group by all
