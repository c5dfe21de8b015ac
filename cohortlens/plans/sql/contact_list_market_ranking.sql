-- Target markets of each focus organisation, ranked by actions.
with latest as (select max(snapshot_date) as s from organisation),
org as (
    select distinct upper(org_key) as org_key, trim(org_name) as org_name from organisation, latest
    where snapshot_date = s and segment = 'Focus'
),
target as (
    select upper(org_key) as org_key, trim(market) as market, max(market_stage) as market_stage, max(tm_start) as tm_start
    from customer_market, latest where snapshot_date = s
    group by all having bool_or(target_flag = 'Target Market')
),
acts as (
    select upper(org_key) as org_key, trim(market) as market, count(distinct action_id) as actions from action, latest
    where snapshot_date = s and end_date > date '2019-07-01' and lower(trim(status)) <> 'withdrawn'
    group by all
)
select o.org_key, o.org_name, t.market, m.region, t.market_stage, t.tm_start,
       nullif(count(t.market) over (partition by o.org_key), 0) as target_markets, a.actions,
       row_number() over (partition by o.org_key order by a.actions desc nulls last, t.market) as action_rank
from org o
left join target t on t.org_key = o.org_key
left join market m on m.market = t.market
left join acts a on a.org_key = o.org_key and a.market = t.market
