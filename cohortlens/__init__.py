"""cohortlens: snapshot and survey analytics on Spark.

Compares customers across dated CRM snapshots (engagement panels, clusters,
before/after change, traffic-light flows) and survey contacts across waves
(invitations, response rates, promoter scores), all as Spark DataFrame plans.
"""

from cohortlens.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
