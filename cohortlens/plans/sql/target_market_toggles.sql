-- Organisation-market pairs with their distinct target-market starts and ends.
select upper(org_key) as org_key, trim(market) as market, count(distinct tm_start) as start_count,
       count(distinct tm_end) as end_count, count(distinct tm_start) > 1 as toggled
from customer_market where tm_start is not null
group by all
