-- Distinct contacts invited per scored organisation and wave, with the maximum.
with inv as (
    select contact_key, fiscal_year, wave, invite_id, trim(contact_name) as contact_name, contact_type,
           lower(trim(email)) as email, upper(org_key) as org_key, trim(org_name) as org_name, market,
           focus_group
    from survey_invite where is_duplicate <> 1
    qualify row_number() over (partition by contact_key, fiscal_year, wave order by invite_id) = 1
),
per as (
    select org_key,
       count(distinct contact_key) filter (where fiscal_year = 2020 and wave = 1) as c_2020_1,
       count(distinct contact_key) filter (where fiscal_year = 2020 and wave = 2) as c_2020_2,
       count(distinct contact_key) filter (where fiscal_year = 2020 and wave = 3) as c_2020_3,
       count(distinct contact_key) filter (where fiscal_year = 2021 and wave = 1) as c_2021_1,
       count(distinct contact_key) filter (where fiscal_year = 2021 and wave = 2) as c_2021_2,
       count(distinct contact_key) filter (where fiscal_year = 2021 and wave = 3) as c_2021_3
    from inv group by org_key
),
sc as (select distinct upper(org_key) as org_key, label from intensity_score where model = 'ECT')
select p.org_key, sc.label, c_2020_1, c_2020_2, c_2020_3, c_2021_1, c_2021_2, c_2021_3,
       greatest(c_2020_1, c_2020_2, c_2020_3, c_2021_1, c_2021_2, c_2021_3) as max_contacts
from per p join sc using (org_key)
