-- Promoter category in the latest wave of each fiscal year for contacts answering both.
with resp as (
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
latest_rows as (select v.*, l.answers from latest l join valid v using (contact_key, wave, fiscal_year, response_id)),
c as (select * from latest_rows where nps_category is not null),
b as (select contact_key, arg_max(wave, wave) as wave_before, arg_max(nps_category, wave) as category_before
      from c where fiscal_year = 2020 group by 1),
a as (select contact_key, arg_max(wave, wave) as wave_after, arg_max(nps_category, wave) as category_after
      from c where fiscal_year = 2021 group by 1)
select contact_key, wave_before, wave_after, category_before, category_after from b join a using (contact_key)
