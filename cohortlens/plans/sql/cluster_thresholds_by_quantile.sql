-- Engagement clusters with the tertiles of recent actions at the first snapshot as cuts.
-- uses intensity_clusters
select org_key, snapshot_date, actions_all, low_cut, high_cut, cluster,
       ['Low', 'Medium', 'High'][cluster + 1] as cluster_label,
       string_agg(left(['Low', 'Medium', 'High'][cluster + 1], 1), '') over (
           partition by org_key order by snapshot_date rows between unbounded preceding and unbounded following) as change_code
from (select *, case when actions_all < low_cut then 0 when high_cut is null or actions_all < high_cut then 1 else 2 end as cluster
      from (select org_key, snapshot_date, actions_all,
                   min(actions_all) filter (where pct_rank >= 34) over () as low_cut,
                   min(actions_all) filter (where pct_rank >= 67) over () as high_cut
            from intensity_clusters))
