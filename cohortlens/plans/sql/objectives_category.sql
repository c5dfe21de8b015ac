-- Live cashflow-clinic objectives created in the last 15 months per (org, snapshot).
with org as (
    select upper(org_key) as org_key, snapshot_date, entry_date
    from organisation
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
    qualify row_number() over (partition by upper(org_key), snapshot_date order by loaded_at desc) = 1
),
objs as (
    select distinct upper(org_key) as org_key, objective_id, category, objective_name, status,
           objective_count, created_on, snapshot_date
    from objective
    where snapshot_date in (date '2020-07-02', date '2021-05-02')
)
select j.org_key, j.snapshot_date, cast(sum(j.objective_count) as bigint) as obj_all,
       cast(sum(case when j.created_on > o.entry_date then j.objective_count else 0 end) as bigint) as obj_aftr
from objs j left join org o on o.org_key = j.org_key and o.snapshot_date = j.snapshot_date
where contains(lower(trim(regexp_replace(j.objective_name, '\s+', ' ', 'g'))), 'cashflow clinic')
  and j.status is not null and lower(trim(j.status)) not in ('withdrawn', 'on hold')
  and j.created_on >= cast(j.snapshot_date - interval 15 month as date)
group by all
