-- Invitations, response rate and net promoter score per wave and breakdown.
-- uses invited_with_response
with rows_ as (
    select i.*, s.label
    from invited_with_response i
    left join (select distinct upper(org_key) as org_key, label from intensity_score where model = 'CM') s on s.org_key = i.org_key
),
each as (
    select *, 'all' as breakdown, null as group_value from rows_
    union all select *, 'focus_group', focus_group from rows_
    union all select *, 'contact_type', contact_type from rows_
    union all select *, 'intensity', label from rows_
)
select *, responded / invited as response_rate,
       (promoters - detractors) / nullif(promoters + passives + detractors, 0) * 100 as nps
from (select fiscal_year, wave, breakdown, group_value, count(*) as invited, count(*) filter (where responded) as responded,
             count(*) filter (where nps_category = 'Promoter') as promoters,
             count(*) filter (where nps_category = 'Passive') as passives,
             count(*) filter (where nps_category = 'Detractor') as detractors
      from each group by all)
