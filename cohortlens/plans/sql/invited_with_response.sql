-- Each non-duplicate invitation with the contact's latest response to that wave.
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
latest as (
    select contact_key, wave, fiscal_year, arg_max(response_id, (submitted_at, response_id)) as response_id,
           count(*) as answers
    from valid group by all
),
latest_rows as (select v.*, l.answers from latest l join valid v using (contact_key, wave, fiscal_year, response_id))
select i.contact_key, i.fiscal_year, i.wave, i.org_key, i.focus_group, i.contact_type,
       l.response_id is not null as responded, l.response_id, l.nps_code, l.nps_category
from inv i left join latest_rows l using (contact_key, fiscal_year, wave)
