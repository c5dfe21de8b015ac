-- Response flag per invited wave, total responses and rate over invitations.
with inv as (
    select contact_key, fiscal_year, wave, invite_id, trim(contact_name) as contact_name, contact_type,
           lower(trim(email)) as email, upper(org_key) as org_key, trim(org_name) as org_name, market,
           focus_group
    from survey_invite where is_duplicate <> 1
    qualify row_number() over (partition by contact_key, fiscal_year, wave order by invite_id) = 1
),
resp as (
    select response_id,
           case when strpos(contact_wave_year, '-wave') > 0
                then substr(contact_wave_year, 1, strpos(contact_wave_year, '-wave') - 1) end as contact_key,
           try_cast(nullif(regexp_extract(wave_year, 'wave (\d+)', 1), '') as integer) as wave,
           case when regexp_matches(right(wave_year, 4), '^\d{4}$') then cast(right(wave_year, 4) as integer) end
               as fiscal_year,
           nps_code, raw_score,
           case nps_code when 100 then 'Promoter' when 0 then 'Passive' when -100 then 'Detractor' end
               as nps_category,
           submitted_at
    from survey_response
),
valid as (select * from resp where contact_key is not null and wave is not null and fiscal_year is not null),
ans as (select distinct contact_key, fiscal_year, wave from valid),
f as (
    select i.contact_key, i.fiscal_year, i.wave, a.contact_key is not null as answered
    from inv i left join ans a using (contact_key, fiscal_year, wave)
),
per as (
    select contact_key,
       max(case when fiscal_year = 2020 and wave = 1 and answered then 1 else 0 end) as r_2020_1,
       max(case when fiscal_year = 2020 and wave = 2 and answered then 1 else 0 end) as r_2020_2,
       max(case when fiscal_year = 2020 and wave = 3 and answered then 1 else 0 end) as r_2020_3,
       max(case when fiscal_year = 2021 and wave = 1 and answered then 1 else 0 end) as r_2021_1,
       max(case when fiscal_year = 2021 and wave = 2 and answered then 1 else 0 end) as r_2021_2,
       max(case when fiscal_year = 2021 and wave = 3 and answered then 1 else 0 end) as r_2021_3,
       count(*) as invites_count
    from f group by contact_key
)
select *, r_2020_1 + r_2020_2 + r_2020_3 + r_2021_1 + r_2021_2 + r_2021_3 as total_responses,
       (r_2020_1 + r_2020_2 + r_2020_3 + r_2021_1 + r_2021_2 + r_2021_3) * 1.0 / invites_count as response_rate
from per
