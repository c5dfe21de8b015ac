-- Focus organisations per snapshot and change from the previous snapshot.
with c as (
    select snapshot_date, count(distinct case when segment = 'Focus' then upper(org_key) end) as customer_count
    from organisation group by 1
)
select snapshot_date, customer_count,
       customer_count - lag(customer_count) over (order by snapshot_date) as change
from c
