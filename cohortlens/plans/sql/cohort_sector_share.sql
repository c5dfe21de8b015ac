-- Share of each status-change cohort within each sector.
with rows_ as (
    select distinct upper(org_key) as org_key, snapshot_date, org_name, sector, segment, entry_date,
           traffic_light
    from organisation
    where snapshot_date in (date '2020-07-02', date '2020-10-02', date '2021-05-02')
),
post as (select * from rows_ where snapshot_date = date '2021-05-02' and segment = 'Focus'),
base as (
    select p.org_key, p.org_name, p.sector,
           case when p.entry_date is null then 'undefined'
                when p.entry_date < date '2020-03-01' then 'Cohort 1'
                when p.entry_date < date '2020-07-01' then 'Cohort 2'
                when p.entry_date < date '2020-10-01' then 'Cohort 3'
                else 'Cohort 4' end as cohort
    from post p
    where p.org_key in (select org_key from rows_ where snapshot_date = date '2020-07-02')
),
panel as (
select r.org_key, r.snapshot_date,
       case r.snapshot_date when date '2020-07-02' then 'Pre' when date '2020-10-02' then 'Mid'
            else 'Post' end as state,
       b.org_name, b.sector, b.cohort, r.traffic_light,
       case when r.traffic_light is null then -1 when r.traffic_light = 'Black' then 0
            when r.traffic_light = 'Red' then 1 when r.traffic_light = 'Orange' then 2
            when r.traffic_light = 'Green' then 3 end as light_id,
       count(*) over (partition by r.org_key) as snapshot_count
from rows_ r join base b using (org_key)
),
prepost as (
    select org_key, max(sector) as sector,
           max(light_id) filter (where state = 'Pre') as pre,
           max(light_id) filter (where state = 'Post') as post
    from panel group by org_key
),
sc as (
    select org_key, sector, pre, post,
           case when pre = -1 then 'no pre data' when pre > post then 'worse' when pre < post then 'better'
                when pre = post and post = 3 then 'no change green'
                when pre = post and post = 2 then 'no change orange'
                when pre = post and post = 1 then 'no change red'
                when pre = post and post = 0 then 'no change black' end as status_cohort
    from prepost
)
, counts as (
    select sector, status_cohort, count(*) as customers from sc
    where status_cohort is not null group by all
)
select sector, status_cohort, customers,
       customers / sum(customers) over (partition by sector) as share
from counts
