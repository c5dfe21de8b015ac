-- Nulls and share of nulls in every column of the organisation table.
select 'org_key' as "column", count(*) filter (where org_key is null) as nulls,
       count(*) filter (where org_key is null) / count(*) as share from organisation
union all
select 'snapshot_date' as "column", count(*) filter (where snapshot_date is null) as nulls,
       count(*) filter (where snapshot_date is null) / count(*) as share from organisation
union all
select 'org_name' as "column", count(*) filter (where org_name is null) as nulls,
       count(*) filter (where org_name is null) / count(*) as share from organisation
union all
select 'sector' as "column", count(*) filter (where sector is null) as nulls,
       count(*) filter (where sector is null) / count(*) as share from organisation
union all
select 'segment' as "column", count(*) filter (where segment is null) as nulls,
       count(*) filter (where segment is null) / count(*) as share from organisation
union all
select 'prev_segment' as "column", count(*) filter (where prev_segment is null) as nulls,
       count(*) filter (where prev_segment is null) / count(*) as share from organisation
union all
select 'entry_date' as "column", count(*) filter (where entry_date is null) as nulls,
       count(*) filter (where entry_date is null) / count(*) as share from organisation
union all
select 'age_months' as "column", count(*) filter (where age_months is null) as nulls,
       count(*) filter (where age_months is null) / count(*) as share from organisation
union all
select 'manager' as "column", count(*) filter (where manager is null) as nulls,
       count(*) filter (where manager is null) / count(*) as share from organisation
union all
select 'traffic_light' as "column", count(*) filter (where traffic_light is null) as nulls,
       count(*) filter (where traffic_light is null) / count(*) as share from organisation
union all
select 'covid_update' as "column", count(*) filter (where covid_update is null) as nulls,
       count(*) filter (where covid_update is null) / count(*) as share from organisation
union all
select 'loaded_at' as "column", count(*) filter (where loaded_at is null) as nulls,
       count(*) filter (where loaded_at is null) / count(*) as share from organisation
