-- Every answer of each contact in its latest (fiscal year, wave), ties kept.
with a as (
    select answer_id, contact_key,
           case when regexp_matches(right(wave_year, 4), '^\d{4}$') then cast(right(wave_year, 4) as integer) end
               as fiscal_year,
           try_cast(nullif(regexp_extract(wave_year, 'wave (\d+)', 1), '') as integer) as wave,
           question, case when not regexp_matches(answer, '^\s*$') then answer end as answer
    from survey_answer
),
v as (select * from a where fiscal_year is not null and wave is not null)
select answer_id, contact_key, fiscal_year, wave, question, answer
from v
qualify fiscal_year * 1000 + wave = max(fiscal_year * 1000 + wave) over (partition by contact_key)
