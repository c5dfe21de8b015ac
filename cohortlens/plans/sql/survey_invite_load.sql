-- Invitations without flagged duplicates, one per (contact, fiscal year, wave): the lowest invite_id.
select contact_key, fiscal_year, wave, invite_id, trim(contact_name) as contact_name, contact_type,
       lower(trim(email)) as email, upper(org_key) as org_key, trim(org_name) as org_name, market,
       focus_group
from survey_invite
where is_duplicate <> 1
qualify row_number() over (partition by contact_key, fiscal_year, wave order by invite_id) = 1
