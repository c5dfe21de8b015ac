-- Respondents who said it was too soon to tell: answers by question, change code and target markets.
-- uses intensity_clusters, too_soon_target_markets
select w.org_key, w.contact_key, w.wave_year, n.respondent_name, n.answers,
       (select max(change_code) from intensity_clusters c where c.org_key = w.org_key) as change_code,
       coalesce(len(m.markets), 0) as target_markets, m.markets
from (select distinct upper(org_key) as org_key, contact_key, wave_year from survey_answer
      where lower(trim(question)) = 'too soon to tell why' and not regexp_matches(answer, '^\s*$')) w
join (select org_key, contact_key, wave_year, max(name) as respondent_name,
             map_from_entries(list({'k': question, 'v': answer})) as answers
      from (select upper(org_key) as org_key, contact_key, wave_year, question, max(respondent_name) as name,
                   max(case when not regexp_matches(answer, '^\s*$') then answer end) as answer
            from survey_answer group by all)
      group by all) n using (org_key, contact_key, wave_year)
left join (select org_key, list({'market': market, 'market_stage': market_stage, 'tm_start': tm_start,
                                 'tm_age_months': tm_age_months} order by market) as markets
           from (select distinct org_key, market, market_stage, tm_start, tm_age_months from too_soon_target_markets
                 where market is not null)
           group by all) m on m.org_key = w.org_key
