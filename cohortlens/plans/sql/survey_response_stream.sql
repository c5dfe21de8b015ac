-- Latest answer per (contact, wave, fiscal year) over every response, with the number of answers.
with parsed as (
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
valid as (select * from parsed where contact_key is not null and wave is not null and fiscal_year is not null)
select contact_key, wave, fiscal_year, response_id, nps_code, raw_score, nps_category, submitted_at,
       count(*) over (partition by contact_key, wave, fiscal_year) as answers
from valid
qualify row_number() over (partition by contact_key, wave, fiscal_year
                           order by submitted_at desc, response_id desc) = 1
