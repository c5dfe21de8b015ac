"""What leaves the survey team: the report of each wave, the analysis file, and whom to remind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import exprs as X
from cohortlens.operators.frames import global_row
from cohortlens.plans.engagement import before_after_wide
from cohortlens.plans.survey import AFTER_YEAR, invited_with_response, invites, responses, scores
from cohortlens.session import materialize, shared_dir
from cohortlens.sources.csv_export import read_csv_as, write_csv


def survey_wave_report(spark: SparkSession, data_dir: str, model: str = "CM") -> DataFrame:
    """Invitations, response rate and net promoter score of each wave: for all, and by focus
    group, contact type and engagement-intensity label. Missing values form a group."""
    counts = {"invited": F.lit(True), "responded": F.col("responded"),
              **{f"{name.lower()}s": F.col("nps_category") == name for _, name in X.NPS_CATEGORIES}}
    # Counted per organisation before it meets its label, so one with very many contacts
    # is joined as a few rows; and once per combination before that is repeated.
    keys = ["fiscal_year", "wave", "focus_group", "contact_type"]
    invited = invited_with_response(spark, data_dir).groupBy("org_key", *keys).agg(
        *[F.count_if(hit).alias(name) for name, hit in counts.items()])
    labels = scores(spark, data_dir, model).select("org_key", "label")
    combined = invited.join(labels, "org_key", "left").groupBy(*keys, "label").agg(
        *[F.sum(name).alias(name) for name in counts])
    groups = {"all": F.lit(None).cast("string"), "focus_group": F.col("focus_group"),
              "contact_type": F.col("contact_type"), "intensity": F.col("label")}
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("breakdown"), value.alias("group_value"))
                              for name, value in groups.items()]))
    report = combined.select("fiscal_year", "wave", *counts, each).groupBy(
        "fiscal_year", "wave", "breakdown", "group_value").agg(*[F.sum(name).alias(name) for name in counts])
    scored = F.col("promoters") + F.col("passives") + F.col("detractors")
    return report.select(
        "fiscal_year", "wave", "breakdown", "group_value", "invited", "responded",
        (F.col("responded") / F.col("invited")).alias("response_rate"), "promoters", "passives", "detractors",
        F.when(scored > 0, (F.col("promoters") - F.col("detractors")) / scored * 100).alias("nps"))


def survey_engagement_file(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           fiscal_year: int = AFTER_YEAR) -> DataFrame:
    """Write the analysis file, every invitation of the year with its answer and its
    organisation's engagement before and after, and return it as read back."""
    keys = ["contact_key", "fiscal_year", "wave"]
    asked = invites(spark, data_dir).select(*keys, "contact_name", "org_name")
    answers = responses(spark, data_dir).select("response_id", "raw_score", "comment")
    engagement = before_after_wide(spark, data_dir).select(
        "org_key", *[X.label_of(X.bucket(f"actions_all_{side}")).alias(f"cluster_{side}") for side in ("prev", "aftr")],
        "change_code", "outcome_all_prev", "outcome_all_aftr", "growth_cohort")
    rows = (invited_with_response(spark, data_dir).where(F.col("fiscal_year") == fiscal_year)
            .join(asked, keys).join(answers, "response_id", "left").join(engagement, "org_key", "left")
            .select("contact_key", "wave", "contact_name", "org_key", "org_name", "focus_group", "responded",
                    "nps_category", "raw_score", "comment", "cluster_prev", "cluster_aftr", "change_code",
                    "outcome_all_prev", "outcome_all_aftr", "growth_cohort"))
    folder = f"{(out_dir or shared_dir(spark, 'survey_engagement_file')).rstrip('/')}/csv"
    write_csv(rows, folder)
    return read_csv_as(spark, folder, T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]))


#: Bounds of how many invitations the average contact counts for.
LEAST_WEIGHT, GREATEST_WEIGHT = 0.1, 1000.0


def response_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each contact invited to the latest wave is to answer.

    A contact's own record of earlier waves is mixed with the average rate. How much the
    average weighs is learnt from how far contacts differ: where two answers of one
    contact agree more often than those of any two, its record counts for more. A contact
    without a record gets the average. Answers to the latest wave take no part.
    """
    rows = materialize(invited_with_response(spark, data_dir).select(
        "contact_key", "org_key", F.struct("fiscal_year", "wave").alias("at"), "responded"))
    latest = rows.agg(F.max("at").alias("at")).first()["at"]
    if latest is None:
        latest = (0, 0)
    now = (F.col("at.fiscal_year") == latest[0]) & (F.col("at.wave") == latest[1])
    contacts = rows.groupBy("contact_key").agg(
        F.max(F.when(now, F.col("org_key"))).alias("org_key"), F.max(now).alias("_asked"),
        F.count_if(~now).alias("earlier_invites"), F.count_if(~now & F.col("responded")).alias("earlier_responses"),
        F.max(now & F.col("responded")).alias("responded"))
    invited, answered = F.col("earlier_invites"), F.col("earlier_responses")
    seen = {name: float(value or 0) for name, value in global_row(
        contacts, F.sum(invited).alias("invited"), F.sum(answered).alias("answered"),
        F.sum(invited * (invited - 1)).alias("pairs"), F.sum(answered * (answered - 1)).alias("both")).items()}
    average = (seen["answered"] + 1) / (seen["invited"] + 2)
    both = seen["both"] / seen["pairs"] if seen["pairs"] else average * (average + 1) / 2
    apart = both - average**2
    weight = min(max((average - both) / apart, LEAST_WEIGHT), GREATEST_WEIGHT) if apart > 0 else GREATEST_WEIGHT
    return contacts.where("_asked").select(
        "contact_key", "org_key", "earlier_invites", "earlier_responses", "responded",
        ((answered + average * weight) / (invited + weight)).alias("probability"))
