-- Pearson correlation of label code and of final score with the promoter code.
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
latest_rows as (select v.*, l.answers from latest l join valid v using (contact_key, wave, fiscal_year, response_id)),
sc as (
    select distinct upper(org_key) as org_key, label, fund, market_count, final_score
    from intensity_score where model = 'ECT'
),
j as (
    select case sc.label when 'Light' then 0 when 'Med' then 1 when 'High' then 2 end as label_code,
           sc.final_score, l.nps_code
    from inv i join latest_rows l using (contact_key, fiscal_year, wave) join sc on sc.org_key = i.org_key
)
select 'label_code' as x, count(*) as n,
       case when count(*) >= 2 and var_pop(label_code) > 0 and var_pop(nps_code) > 0
            then corr(label_code, nps_code) end as corr
from j where label_code is not null and nps_code is not null
union all
select 'final_score', count(*),
       case when count(*) >= 2 and var_pop(final_score) > 0 and var_pop(nps_code) > 0
            then corr(final_score, nps_code) end
from j where final_score is not null and nps_code is not null
