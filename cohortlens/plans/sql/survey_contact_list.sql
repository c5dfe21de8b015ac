-- The next survey's contact list: organisations at the latest snapshot with their stratified
-- wave, target markets, live actions and live objectives, and each invited contact ranked by
-- invitations (most first, then contact key).
with latest as (select max(snapshot_date) as s from organisation),
org as (
    select upper(org_key) as org_key, trim(org_name) as org_name, sector, segment
    from organisation
    where snapshot_date = (select s from latest)
    qualify row_number() over (partition by upper(org_key), snapshot_date order by loaded_at desc) = 1
),
waves as (
    select org_key, cast(row_number() over (partition by segment, sector order by org_key) % 2 + 1 as integer)
               as survey_wave
    from org
),
mk as (
    select upper(org_key) as org_key, count(distinct trim(market)) as target_markets
    from customer_market
    where snapshot_date = (select s from latest) and target_flag = 'Target Market'
    group by 1
),
acts as (
    select upper(org_key) as org_key, count(distinct action_id) as live_actions
    from action
    where snapshot_date = (select s from latest)
      and status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
    group by 1
),
objs as (
    select org_key, sum(objective_count) as live_objectives
    from (select distinct upper(org_key) as org_key, objective_id, category, objective_name, status,
                 objective_count, created_on, snapshot_date
          from objective where snapshot_date = (select s from latest))
    where status is not null and lower(trim(status)) not in ('withdrawn', 'on hold')
    group by 1
),
inv as (
    select contact_key, fiscal_year, wave, invite_id, trim(contact_name) as contact_name, contact_type,
           lower(trim(email)) as email, upper(org_key) as org_key
    from survey_invite
    where is_duplicate <> 1
    qualify row_number() over (partition by contact_key, fiscal_year, wave order by invite_id) = 1
),
contacts as (
    select org_key, contact_key, count(*) as invitations,
           arg_max({'n': contact_name, 'e': email, 't': contact_type}, (fiscal_year, wave, invite_id)) as c
    from inv group by all
),
ranked as (
    select *, row_number() over (partition by org_key order by invitations desc, contact_key) as contact_rank
    from contacts
)
select r.org_key, o.org_name, o.sector, o.segment, w.survey_wave, r.contact_key,
       r.c.n as contact_name, r.c.e as email, r.c.t as contact_type, r.invitations,
       cast(r.contact_rank as integer) as contact_rank,
       coalesce(m.target_markets, 0) as target_markets, coalesce(a.live_actions, 0) as live_actions,
       cast(coalesce(j.live_objectives, 0) as bigint) as live_objectives
from ranked r
join org o on o.org_key = r.org_key
left join waves w on w.org_key = r.org_key
left join mk m on m.org_key = r.org_key
left join acts a on a.org_key = r.org_key
left join objs j on j.org_key = r.org_key
