-- Per organisation, the first non-null value of each invitation attribute by invite_id.
select upper(org_key) as org_key,
       arg_min(contact_type, invite_id) filter (where contact_type is not null) as contact_type,
       arg_min(email, invite_id) filter (where email is not null) as email,
       arg_min(market, invite_id) filter (where market is not null) as market,
       arg_min(focus_group, invite_id) filter (where focus_group is not null) as focus_group
from survey_invite group by 1
