-- Promoter category flows from fiscal year 2020 to 2021, per focus group and for all.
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
m as (
    select contact_key,
       max(nps_category) filter (where fiscal_year = 2020 and wave = 1) as w_2020_1,
       max(nps_category) filter (where fiscal_year = 2020 and wave = 2) as w_2020_2,
       max(nps_category) filter (where fiscal_year = 2020 and wave = 3) as w_2020_3,
       max(nps_category) filter (where fiscal_year = 2021 and wave = 1) as w_2021_1,
       max(nps_category) filter (where fiscal_year = 2021 and wave = 2) as w_2021_2,
       max(nps_category) filter (where fiscal_year = 2021 and wave = 3) as w_2021_3
    from valid where nps_category is not null group by contact_key
),
org as (select contact_key, arg_min(upper(org_key), invite_id) as org_key from survey_invite group by 1),
nwm as (
    select m.contact_key, org.org_key, w_2020_1, w_2020_2, w_2020_3, w_2021_1, w_2021_2, w_2021_3,
           cast((w_2020_1 is not null)::int + (w_2020_2 is not null)::int + (w_2020_3 is not null)::int
                + (w_2021_1 is not null)::int + (w_2021_2 is not null)::int + (w_2021_3 is not null)::int as integer)
               as total_waves,
           coalesce(w_2020_3, w_2020_2, w_2020_1) as h_2020, coalesce(w_2021_3, w_2021_2, w_2021_1) as h_2021
    from m left join org using (contact_key)
)
, fg as (
    select contact_key, arg_min(focus_group, invite_id) as focus_group
    from survey_invite where fiscal_year = 2021 group by 1
),
edges as (
    select coalesce(fg.focus_group, 'undefined') as focus_group, h_2020 || ' FY20' as source,
           h_2021 || ' FY21' as target
    from nwm left join fg using (contact_key)
    where h_2020 is not null and h_2021 is not null
)
select focus_group, source, target, count(*) as value from edges group by all
union all
select 'all', source, target, count(*) from edges group by all
