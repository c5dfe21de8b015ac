-- One row per (organisation, market, snapshot) with repeated listings merged.
select upper(org_key) as org_key, trim(market) as market, snapshot_date,
       case when max(case when target_flag = 'Target Market' then 1 else 0 end) = 1
            then 'Target Market' else max(target_flag) end as target_flag,
       max(market_stage) as market_stage, max(tm_start) as tm_start, max(tm_end) as tm_end,
       count(*) as rows
from customer_market
group by upper(org_key), trim(market), snapshot_date
