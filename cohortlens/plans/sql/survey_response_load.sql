-- Parsed responses whose wave labels parse: contact, wave, fiscal year and promoter category.
with parsed as (
    select response_id,
           case when strpos(contact_wave_year, '-wave') > 0
                then substr(contact_wave_year, 1, strpos(contact_wave_year, '-wave') - 1) end as contact_key,
           try_cast(nullif(regexp_extract(wave_year, 'wave (\d+)', 1), '') as integer) as wave,
           case when regexp_matches(right(wave_year, 4), '^\d{4}$') then cast(right(wave_year, 4) as integer) end
               as fiscal_year,
           respondent_name, nps_code, raw_score,
           case nps_code when 100 then 'Promoter' when 0 then 'Passive' when -100 then 'Detractor' end
               as nps_category,
           case when not regexp_matches(comment, '^\s*$')
                then regexp_replace(comment, '\r\n|\r|\n', ' ', 'g') end as comment,
           submitted_at
    from survey_response
)
select * from parsed
where contact_key is not null and wave is not null and fiscal_year is not null
