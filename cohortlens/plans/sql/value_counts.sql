-- Frequency of each action status spelling per snapshot, most frequent first.
with c as (
    select snapshot_date, status, count(*) as count
    from (select distinct * from action) group by all
)
select snapshot_date, status, count, count * 1.0 / sum(count) over (partition by snapshot_date) as share,
       row_number() over (partition by snapshot_date order by count desc, status asc) as rank
from c
