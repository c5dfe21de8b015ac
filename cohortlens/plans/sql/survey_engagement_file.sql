-- Every 2021 invitation with its answer and its organisation's engagement before and after.
-- uses invited_with_response, survey_invite_load, survey_response_load, before_after_wide
select i.contact_key, i.wave, nullif(n.contact_name, '') as contact_name, i.org_key, nullif(n.org_name, '') as org_name,
       i.focus_group, i.responded, i.nps_category, r.raw_score, r.comment,
       case when w.actions_all_prev < 4 then 'Low' when w.actions_all_prev < 12 then 'Medium' when w.actions_all_prev >= 12 then 'High' end as cluster_prev,
       case when w.actions_all_aftr < 4 then 'Low' when w.actions_all_aftr < 12 then 'Medium' when w.actions_all_aftr >= 12 then 'High' end as cluster_aftr,
       w.change_code, w.outcome_all_prev, w.outcome_all_aftr, w.growth_cohort
from invited_with_response i
join survey_invite_load n using (contact_key, fiscal_year, wave)
left join survey_response_load r on r.response_id = i.response_id
left join before_after_wide w on w.org_key = i.org_key
where i.fiscal_year = 2021
