-- Promoter codes per contact and survey period, ranked within each intensity label.
-- uses nps_wave_matrix
with codes as (
    select contact_key, org_key,
           case coalesce(w_2020_2, w_2020_1) when 'Promoter' then 100 when 'Passive' then 0 when 'Detractor' then -100 end as w_1or2,
           case w_2020_3 when 'Promoter' then 100 when 'Passive' then 0 when 'Detractor' then -100 end as w_3,
           case coalesce(w_2021_2, w_2021_1) when 'Promoter' then 100 when 'Passive' then 0 when 'Detractor' then -100 end as w_4or5,
           case w_2021_3 when 'Promoter' then 100 when 'Passive' then 0 when 'Detractor' then -100 end as w_6
    from nps_wave_matrix
)
select c.*, s.label, coalesce(w_1or2, 0) + coalesce(w_3, 0) + coalesce(w_4or5, 0) + coalesce(w_6, 0) as nps_sum,
       row_number() over (partition by s.label order by nps_sum desc, contact_key) as position
from codes c
left join (select distinct upper(org_key) as org_key, label from intensity_score where model = 'CM') s on s.org_key = c.org_key
