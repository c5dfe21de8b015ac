-- Members of the active customer groups led by each focus organisation.
select distinct o.org_key, o.org_name, o.sector, g.group_key, g.group_name, g.member_name
from (select distinct upper(org_key) as org_key, trim(org_name) as org_name, sector from organisation
      where snapshot_date = (select max(snapshot_date) from organisation) and segment = 'Focus') o
left join (select upper(primary_org_key) as org_key, group_key, trim(group_name) as group_name, trim(member_name) as member_name
           from customer_group
           where lower(trim(group_status)) = 'active' and lower(trim(member_status)) = 'coalition member') g
    on g.org_key = o.org_key
