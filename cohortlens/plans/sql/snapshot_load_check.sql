-- Rows, entities, changes since the previous snapshot and orphans of every extract.
with every as (
    select 'organisation' as source_table, upper(org_key) as entity, upper(org_key) as org_key, snapshot_date from organisation
    union all select 'action', cast(action_id as varchar), upper(org_key), snapshot_date from action
    union all select 'outcome', cast(outcome_id as varchar), upper(org_key), snapshot_date from outcome
    union all select 'objective', cast(objective_id as varchar), upper(org_key), snapshot_date from objective
    union all select 'fund', cast(fund_id as varchar), upper(org_key), snapshot_date from fund
),
dates as (
    select source_table, snapshot_date, lag(snapshot_date) over (partition by source_table order by snapshot_date) as earlier
    from (select distinct source_table, snapshot_date from every)
),
present as (select distinct source_table, entity, snapshot_date from every)
select *, row_count - entities as repeated_rows from (
select d.source_table, d.snapshot_date,
       (select count(*) from every e where e.source_table = d.source_table and e.snapshot_date = d.snapshot_date) as row_count,
       (select count(*) from present p where p.source_table = d.source_table and p.snapshot_date = d.snapshot_date) as entities,
       case when d.earlier is not null then
           (select count(*) from present p where p.source_table = d.source_table and p.snapshot_date = d.snapshot_date
              and not exists (select 1 from present q where q.source_table = p.source_table and q.entity = p.entity
                                and q.snapshot_date = d.earlier)) end as added,
       case when d.earlier is not null then
           (select count(*) from present p where p.source_table = d.source_table and p.snapshot_date = d.earlier
              and not exists (select 1 from present q where q.source_table = p.source_table and q.entity = p.entity
                                and q.snapshot_date = d.snapshot_date)) end as gone,
       (select count(distinct e.entity) from every e where e.source_table = d.source_table and e.snapshot_date = d.snapshot_date
           and not exists (select 1 from organisation o where upper(o.org_key) = e.org_key
                             and o.snapshot_date = e.snapshot_date)) as orphans
from dates d
)
