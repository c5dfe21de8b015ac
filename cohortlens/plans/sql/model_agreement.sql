-- Organisations per pair of labels of the two intensity models.
with s as (select distinct upper(org_key) as org_key, model, label from intensity_score),
p as (
    select e.org_key, e.label as ect_label, c.label as cm_label
    from s e join s c on c.org_key = e.org_key and e.model = 'ECT' and c.model = 'CM'
)
select ect_label, cm_label, count(*) as customers, ect_label = cm_label as agree from p group by all
