-- The organisation behind each customer-group member, by any name it ever bore.
-- uses contact_list_group_members
with named as (
    select distinct lower(trim(regexp_replace(org_name, '\s+', ' ', 'g'))) as name, upper(org_key) as org_key from organisation
),
latest as (
    select upper(org_key) as org_key, arg_max(segment, snapshot_date) as segment, arg_max(sector, snapshot_date) as sector
    from organisation group by all
),
members as (
    select m.org_key, m.group_key, m.group_name, m.member_name, count(n.org_key) as candidates, min(n.org_key) as one
    from contact_list_group_members m
    left join named n on n.name = lower(trim(regexp_replace(m.member_name, '\s+', ' ', 'g')))
    where m.member_name is not null group by all
)
select m.org_key, m.group_key, m.group_name, m.member_name, m.candidates,
       case m.candidates when 0 then 'none' when 1 then 'unique' else 'ambiguous' end as match,
       l.org_key as member_key, l.segment as member_segment, l.sector as member_sector
from members m left join latest l on m.candidates = 1 and l.org_key = m.one
