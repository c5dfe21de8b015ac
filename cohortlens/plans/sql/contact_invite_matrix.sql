-- Contact x wave invitation flags with the number of waves invited.
with inv as (
    select contact_key, fiscal_year, wave, invite_id, trim(contact_name) as contact_name, contact_type,
           lower(trim(email)) as email, upper(org_key) as org_key, trim(org_name) as org_name, market,
           focus_group
    from survey_invite where is_duplicate <> 1
    qualify row_number() over (partition by contact_key, fiscal_year, wave order by invite_id) = 1
)
select contact_key, arg_min(contact_name, invite_id) as contact_name,
       max(case when fiscal_year = 2020 and wave = 1 then 1 else 0 end) as i_2020_1,
       max(case when fiscal_year = 2020 and wave = 2 then 1 else 0 end) as i_2020_2,
       max(case when fiscal_year = 2020 and wave = 3 then 1 else 0 end) as i_2020_3,
       max(case when fiscal_year = 2021 and wave = 1 then 1 else 0 end) as i_2021_1,
       max(case when fiscal_year = 2021 and wave = 2 then 1 else 0 end) as i_2021_2,
       max(case when fiscal_year = 2021 and wave = 3 then 1 else 0 end) as i_2021_3,
       count(*) as invites_count
from inv group by contact_key
