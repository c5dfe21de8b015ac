-- Alternating survey waves within (segment, sector) strata at the latest snapshot.
with o as (
    select upper(org_key) as org_key, segment, sector
    from organisation where snapshot_date = (select max(snapshot_date) from organisation)
    qualify row_number() over (partition by upper(org_key) order by loaded_at desc) = 1
)
select org_key, segment, sector,
       cast(row_number() over (partition by segment, sector order by org_key) % 2 + 1 as integer) as survey_wave
from o
