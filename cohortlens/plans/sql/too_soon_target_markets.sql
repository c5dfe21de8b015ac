-- Target markets of everyone who explained why it was too soon to tell.
-- uses intensity_clusters
select w.org_key, w.contact_key, w.respondent_name, m.market, m.market_stage, m.tm_start,
       case when m.tm_start <= m.snapshot_date then cast(datesub('month', m.tm_start, m.snapshot_date) as int) end as tm_age_months,
       (select max(change_code) from intensity_clusters c where c.org_key = w.org_key) as change_code
from (select upper(org_key) as org_key, contact_key, arg_min(respondent_name, answer_id) as respondent_name
      from survey_answer
      where lower(trim(question)) = 'too soon to tell why' and not regexp_matches(answer, '^\s*$')
      group by all) w
left join (select upper(org_key) as org_key, trim(market) as market, snapshot_date,
                  max(market_stage) as market_stage, max(tm_start) as tm_start
           from customer_market where snapshot_date = (select max(snapshot_date) from customer_market)
           group by all having bool_or(target_flag = 'Target Market')) m on m.org_key = w.org_key
