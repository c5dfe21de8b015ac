"""Survey invitations, responses and promoter scores across waves.

Contacts, waves and fiscal years are parsed once from the wave labels; the
six-wave matrices are conditional aggregates over explicit (year, wave)
pairs, so no pivot needs a pass to discover its values. Per-contact and
per-organisation choices ("lowest invite", "latest answer") are ``min_by`` /
``max_by`` aggregates that combine map-side, never windows over a hot key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import exprs as X
from cohortlens.operators.frames import first_per_key, first_present_per_key, positions_within
from cohortlens.operators.stats import pearson_sql
from cohortlens.plans.engagement import cluster_pairs, intensity_clusters, latest_snapshot
from cohortlens.plans.markets import target_markets_at
from cohortlens.sources.tables import load, load_keyed

# The survey waves of the two fiscal years studied: (fiscal_year, wave).
WAVES = ((2020, 1), (2020, 2), (2020, 3), (2021, 1), (2021, 2), (2021, 3))
BEFORE_YEAR, AFTER_YEAR = 2020, 2021
LABEL_CODES = (("Light", 0), ("Med", 1), ("High", 2))
TOO_SOON_QUESTION = "Too soon to tell why"


def _wave_col(prefix: str, fy: int, wave: int) -> str:
    return f"{prefix}_{fy}_{wave}"


def _is_wave(fy: int, wave: int) -> Column:
    return (F.col("fiscal_year") == fy) & (F.col("wave") == wave)


# --------------------------------------------------------------------------- parsed inputs

def parse_responses(df: DataFrame) -> DataFrame:
    """Add contact_key, wave, fiscal_year, nps_category and a cleaned comment,
    plus ``_valid`` telling whether the wave labels parsed."""
    out = df.select(
        "response_id", X.contact_key_of("contact_wave_year").alias("contact_key"),
        X.wave_of("wave_year").alias("wave"), X.fiscal_year_of("wave_year").alias("fiscal_year"),
        "respondent_name", "nps_code", "raw_score",
        X.nps_category("nps_code").alias("nps_category"),
        X.scrub_newlines(X.blank_to_null("comment")).alias("comment"), "submitted_at",
        "contact_wave_year", "wave_year")
    valid = (F.col("contact_key").isNotNull() & F.col("wave").isNotNull()
             & F.col("fiscal_year").isNotNull())
    return out.withColumn("_valid", valid)


RESPONSE_COLUMNS = ["response_id", "contact_key", "wave", "fiscal_year", "respondent_name",
                    "nps_code", "raw_score", "nps_category", "comment", "submitted_at"]


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsable responses, one row per response."""
    return (parse_responses(load(spark, data_dir, "survey_response"))
            .where("_valid").select(*RESPONSE_COLUMNS))


def latest_of(parsed: DataFrame) -> DataFrame:
    """Per (contact, wave, fiscal year) the latest answer (by submitted_at, then
    response_id) and the number of answers."""
    latest = F.max_by(F.struct("response_id", "nps_code", "raw_score", "nps_category",
                               "submitted_at"),
                      F.struct("submitted_at", "response_id"))
    return (parsed.groupBy("contact_key", "wave", "fiscal_year")
            .agg(latest.alias("_r"), F.count(F.lit(1)).cast("bigint").alias("answers"))
            .select("contact_key", "wave", "fiscal_year", "_r.response_id", "_r.nps_code",
                    "_r.raw_score", "_r.nps_category", "_r.submitted_at", "answers"))


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest answer per (contact, wave, fiscal year) over the whole table."""
    return latest_of(responses(spark, data_dir))


def clean_invites(df: DataFrame) -> DataFrame:
    """Invitation columns normalised: keys upper-cased, names trimmed, email lower-cased."""
    return df.select(
        "contact_key", "fiscal_year", "wave", "invite_id", X.trimmed("contact_name").alias("contact_name"),
        "contact_type", F.lower(X.trimmed("email")).alias("email"), F.upper("org_key").alias("org_key"),
        X.trimmed("org_name").alias("org_name"), "market", "focus_group", "is_duplicate")


INVITE_COLUMNS = ["contact_key", "fiscal_year", "wave", "invite_id", "contact_name",
                  "contact_type", "email", "org_key", "org_name", "market", "focus_group"]


def dedupe_invites(raw: DataFrame) -> DataFrame:
    """Non-duplicate invitations, one per (contact, fiscal year, wave): the lowest invite_id."""
    rows = clean_invites(raw).where(F.col("is_duplicate") != 1).drop("is_duplicate")
    return first_per_key(rows, ["contact_key", "fiscal_year", "wave"], ["invite_id"]).select(
        *INVITE_COLUMNS)


def invites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invitations without duplicate invites, one row per (contact, fiscal year, wave)."""
    return dedupe_invites(load(spark, data_dir, "survey_invite"))


def contact_org(spark: SparkSession, data_dir: str, fiscal_year: int | None = None,
                col: str = "org_key") -> DataFrame:
    """Per contact, ``col`` of its invitation with the lowest invite_id
    (optionally within one fiscal year)."""
    raw = load(spark, data_dir, "survey_invite")
    if fiscal_year is not None:
        raw = raw.where(F.col("fiscal_year") == fiscal_year)
    value = F.upper(col) if col == "org_key" else F.col(col)
    return raw.groupBy("contact_key").agg(F.min_by(value, F.col("invite_id")).alias(col))


def scores(spark: SparkSession, data_dir: str, model: str | None = "ECT") -> DataFrame:
    """Intensity scores, one row per (org, model) (repeated rows are copies)."""
    s = load_keyed(spark, data_dir, "intensity_score")
    if model is not None:
        s = s.where(F.col("model") == model)
    return s.dropDuplicates(["org_key", "model"])


# --------------------------------------------------------------------------- invitations & responses

def invited_with_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invitation with the contact's latest response to that wave, if any."""
    keys = ["contact_key", "fiscal_year", "wave"]
    resp = latest_responses(spark, data_dir).select(
        *keys, "response_id", "nps_code", "nps_category")
    return (invites(spark, data_dir).join(resp, keys, "left")
            .select(*keys, "org_key", "focus_group", "contact_type",
                    F.col("response_id").isNotNull().alias("responded"),
                    "response_id", "nps_code", "nps_category"))


def engagement_by_response(spark: SparkSession, data_dir: str, fiscal_year: int = AFTER_YEAR) -> DataFrame:
    """Invited organisations by focus group, engagement change code and whether
    any of their contacts in that group responded."""
    inv = (invited_with_response(spark, data_dir).where(F.col("fiscal_year") == fiscal_year)
           .groupBy("org_key", "focus_group")
           .agg(F.max(F.col("responded").cast("int")).alias("responded")))
    codes = cluster_pairs(spark, data_dir).select("org_key", "change_code")
    return (inv.join(codes, "org_key").groupBy("focus_group", "change_code", "responded")
            .agg(F.count_distinct("org_key").cast("bigint").alias("customers")))


def cluster_mix_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invited organisations per focus group and cluster, before and after, stacked."""
    orgs = invites(spark, data_dir).select("org_key", "focus_group").distinct()
    clusters = intensity_clusters(spark, data_dir).select(
        "org_key", F.when(F.col("snapshot_date") == X.d(X.PREV), F.lit("prev"))
        .otherwise(F.lit("aftr")).alias("period"), "cluster_label")
    return (orgs.join(clusters, "org_key").groupBy("focus_group", "period", "cluster_label")
            .agg(F.count_distinct("org_key").cast("bigint").alias("customers")))


def nps_change(spark: SparkSession, data_dir: str, before: int = BEFORE_YEAR,
               after: int = AFTER_YEAR) -> DataFrame:
    """Promoter category in the latest wave of each year, for contacts answering both."""
    rows = latest_responses(spark, data_dir).where(F.col("nps_category").isNotNull())

    def last_wave(fy):
        return F.max_by(F.struct("wave", "nps_category"),
                        F.when(F.col("fiscal_year") == fy, F.col("wave")))

    per = rows.groupBy("contact_key").agg(last_wave(before).alias("_b"), last_wave(after).alias("_a"))
    return (per.where(F.col("_b").isNotNull() & F.col("_a").isNotNull())
            .select("contact_key", F.col("_b.wave").alias("wave_before"),
                    F.col("_a.wave").alias("wave_after"),
                    F.col("_b.nps_category").alias("category_before"),
                    F.col("_a.nps_category").alias("category_after")))


def nps_wave_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact x wave matrix of promoter categories with waves answered, the
    latest answer of each year and the contact's organisation."""
    rows = responses(spark, data_dir).where(F.col("nps_category").isNotNull())
    cols = [_wave_col("w", fy, w) for fy, w in WAVES]
    wide = rows.groupBy("contact_key").agg(*[
        F.max(F.when(_is_wave(fy, w), F.col("nps_category"))).alias(_wave_col("w", fy, w))
        for fy, w in WAVES])
    halves = []
    for year in (BEFORE_YEAR, AFTER_YEAR):
        ordered = [_wave_col("w", fy, w) for fy, w in reversed(WAVES) if fy == year]
        halves.append(X.first_present(ordered).alias(f"h_{year}"))
    return (wide.join(contact_org(spark, data_dir), "contact_key", "left")
            .select("contact_key", "org_key", *cols,
                    X.row_count_present(cols).cast("int").alias("total_waves"), *halves))


def nps_wave_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoter codes per contact and wave with their sum."""
    m = nps_wave_matrix(spark, data_dir)
    scols = []
    for fy, w in WAVES:
        scols.append(X.nps_code_of(_wave_col("w", fy, w)).cast("int").alias(_wave_col("s", fy, w)))
    s = m.select("contact_key", *scols)
    names = [_wave_col("s", fy, w) for fy, w in WAVES]
    return s.withColumn("nps_sum", X.row_sum(names).cast("bigint"))


#: Survey periods as (name, waves); a period takes the first of its waves that was answered.
PERIODS = (("w_1or2", ((2020, 2), (2020, 1))), ("w_3", ((2020, 3),)),
           ("w_4or5", ((2021, 2), (2021, 1))), ("w_6", ((2021, 3),)))


def nps_matrix_by_intensity(spark: SparkSession, data_dir: str, model: str = "CM") -> DataFrame:
    """Promoter codes per contact and survey period, and the contact's position by their sum
    among the contacts whose organisations have the same engagement-intensity label."""
    codes = [X.nps_code_of(X.first_present([_wave_col("w", *wave) for wave in waves])).cast("int").alias(name)
             for name, waves in PERIODS]
    labels = scores(spark, data_dir, model).select("org_key", "label")
    rows = nps_wave_matrix(spark, data_dir).select("contact_key", "org_key", *codes).join(labels, "org_key", "left")
    names = [name for name, _ in PERIODS]
    rows = rows.select("contact_key", "org_key", "label", *names, X.row_sum(names).cast("bigint").alias("nps_sum"))
    return positions_within(rows, ["label"], [F.desc("nps_sum"), "contact_key"], "position")


def nps_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow edges of promoter categories from the earlier to the later fiscal
    year, per focus group and for all groups together."""
    m = (nps_wave_matrix(spark, data_dir)
         .where(F.col(f"h_{BEFORE_YEAR}").isNotNull() & F.col(f"h_{AFTER_YEAR}").isNotNull()))
    groups = contact_org(spark, data_dir, AFTER_YEAR, "focus_group")
    edges = m.join(groups, "contact_key", "left").select(
        "contact_key",
        F.concat(F.col(f"h_{BEFORE_YEAR}"), F.lit(f" FY{BEFORE_YEAR % 100}")).alias("source"),
        F.concat(F.col(f"h_{AFTER_YEAR}"), F.lit(f" FY{AFTER_YEAR % 100}")).alias("target"),
        F.explode(F.array(F.coalesce("focus_group", F.lit("undefined")), F.lit("all")))
        .alias("focus_group"))
    return (edges.groupBy("focus_group", "source", "target")
            .agg(F.count(F.lit(1)).cast("bigint").alias("value")))


def _responses_with_scores(spark, data_dir) -> DataFrame:
    resp = invited_with_response(spark, data_dir).where("responded")
    return resp.join(scores(spark, data_dir, "ECT"), "org_key")


def nps_vs_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per intensity label and promoter category, with how many come
    from organisations holding a fund or several markets."""
    return (_responses_with_scores(spark, data_dir).groupBy("label", "nps_category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("responses"),
                 F.count("fund").cast("bigint").alias("with_fund"),
                 F.count(F.when(F.col("market_count") > 1, 1)).cast("bigint").alias("multi_market")))


def _label_code(col: str) -> Column:
    expr = None
    for label, code in LABEL_CODES:
        cond = F.col(col) == label
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def _pearson(x: str, y: str) -> tuple[Column, Column]:
    """(n, corr) over rows where both are present; corr null if n < 2 or a variance is 0."""
    both = f"`{x}` IS NOT NULL AND `{y}` IS NOT NULL"
    xx = f"CAST(CASE WHEN {both} THEN `{x}` END AS DOUBLE)"
    yy = f"CAST(CASE WHEN {both} THEN `{y}` END AS DOUBLE)"
    n = f"count({xx})"
    return F.expr(n).cast("bigint"), F.expr(pearson_sql(xx, yy, n))


def nps_intensity_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of label code and of final score with promoter code."""
    rows = _responses_with_scores(spark, data_dir).select(
        _label_code("label").alias("label_code"), "final_score", "nps_code")
    aggs = []
    for x in ("label_code", "final_score"):
        n, c = _pearson(x, "nps_code")
        aggs += [n.alias(f"n_{x}"), c.alias(f"c_{x}")]
    wide = rows.agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.col(f"n_{x}").alias("n"),
                                         F.col(f"c_{x}").alias("corr"))
                                for x in ("label_code", "final_score")]))
    return wide.select(pairs.alias("_p")).select("_p.x", "_p.n", "_p.corr")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of promoter code on intensity score over responses."""
    rows = (_responses_with_scores(spark, data_dir)
            .where(F.col("final_score").isNotNull() & F.col("nps_code").isNotNull())
            .select(F.col("final_score").alias("x"), F.col("nps_code").cast("double").alias("y")))
    n = F.count(F.lit(1))
    ok = (n >= 2) & (F.var_pop("x") > 0)
    return rows.agg(n.cast("bigint").alias("n"),
                    F.when(ok, F.regr_slope("y", "x")).alias("slope"),
                    F.when(ok, F.regr_intercept("y", "x")).alias("intercept"))


def contact_invite_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact x wave invitation flags with the number of waves invited."""
    inv = invites(spark, data_dir)
    return inv.groupBy("contact_key").agg(
        F.min_by("contact_name", "invite_id").alias("contact_name"),
        *[F.max(F.when(_is_wave(fy, w), 1).otherwise(0)).cast("int").alias(_wave_col("i", fy, w))
          for fy, w in WAVES],
        F.count(F.lit(1)).cast("int").alias("invites_count"))


def contact_response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invited contact: response flag per wave, total and rate over invitations."""
    keys = ["contact_key", "fiscal_year", "wave"]
    answered = responses(spark, data_dir).select(*keys).distinct().withColumn("_r", F.lit(1))
    flagged = invites(spark, data_dir).select(*keys).join(answered, keys, "left")
    rcols = [_wave_col("r", fy, w) for fy, w in WAVES]
    per = flagged.groupBy("contact_key").agg(
        *[F.max(F.when(_is_wave(fy, w), F.coalesce("_r", F.lit(0))).otherwise(0)).cast("int")
          .alias(_wave_col("r", fy, w)) for fy, w in WAVES],
        F.count(F.lit(1)).cast("int").alias("invites_count"))
    per = per.withColumn("total_responses", X.row_sum(rcols).cast("int"))
    return per.select("contact_key", *rcols, "total_responses", "invites_count",
                      (F.col("total_responses") / F.col("invites_count")).alias("response_rate"))


def rate_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per (model, label, response rate)."""
    rates = (contact_response_rate(spark, data_dir).select("contact_key", "response_rate")
             .join(contact_org(spark, data_dir), "contact_key"))
    return (rates.join(scores(spark, data_dir, None), "org_key")
            .groupBy("model", "label", "response_rate")
            .agg(F.count(F.lit(1)).cast("bigint").alias("contacts")))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations per pair of labels from the two intensity models."""
    s = scores(spark, data_dir, None)
    per = (s.groupBy("org_key")
           .agg(F.max(F.when(F.col("model") == "ECT", F.col("label"))).alias("ect_label"),
                F.max(F.when(F.col("model") == "CM", F.col("label"))).alias("cm_label"),
                F.max((F.col("model") == "ECT").cast("int")).alias("_e"),
                F.max((F.col("model") == "CM").cast("int")).alias("_c")))
    return (per.where((F.col("_e") == 1) & (F.col("_c") == 1))
            .groupBy("ect_label", "cm_label")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
            .withColumn("agree", F.col("ect_label") == F.col("cm_label")))


def customer_invite_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contacts invited per scored organisation and wave, with the maximum."""
    ccols = [_wave_col("c", fy, w) for fy, w in WAVES]
    per = invites(spark, data_dir).groupBy("org_key").agg(*[
        F.count_distinct(F.when(_is_wave(fy, w), F.col("contact_key"))).cast("bigint")
        .alias(_wave_col("c", fy, w)) for fy, w in WAVES])
    labels = scores(spark, data_dir, "ECT").select("org_key", "label")
    return (per.join(labels, "org_key")
            .select("org_key", "label", *ccols,
                    F.greatest(*[F.col(c) for c in ccols]).alias("max_contacts")))


def customer_nonresponse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations none of whose invited contacts ever responded."""
    orgs = contact_org(spark, data_dir)
    rates = contact_response_rate(spark, data_dir).select("contact_key", "response_rate")
    per_org = (rates.join(orgs, "contact_key").groupBy("org_key")
               .agg(F.sum("response_rate").alias("rate_sum"),
                    F.count(F.lit(1)).cast("bigint").alias("contacts")))
    waves = (invites(spark, data_dir).select("contact_key", "fiscal_year", "wave")
             .join(orgs, "contact_key").groupBy("org_key")
             .agg(F.count_distinct("fiscal_year", "wave").cast("bigint").alias("waves_invited")))
    sector = scores(spark, data_dir, "ECT").select("org_key", "sector")
    return (per_org.where(F.col("rate_sum") == 0).join(waves, "org_key", "left")
            .join(sector, "org_key", "left")
            .select("org_key", "sector", F.col("rate_sum").cast("double"), "waves_invited",
                    "contacts"))


def contact_name_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's name in title case for mailing."""
    per = invites(spark, data_dir).groupBy("contact_key").agg(
        F.min_by("contact_name", "invite_id").alias("contact_name"))
    return per.select("contact_key", "contact_name",
                      X.title_case(X.trimmed("contact_name")).alias("title_name"))


def first_present_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation, the first non-null value of each invitation attribute."""
    raw = load_keyed(spark, data_dir, "survey_invite")
    return first_present_per_key(raw, "org_key", "invite_id",
                                 ["contact_type", "email", "market", "focus_group"])


def latest_wave_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer of each contact in its latest (fiscal year, wave), ties kept."""
    rows = (load(spark, data_dir, "survey_answer")
            .select("answer_id", "contact_key", X.fiscal_year_of("wave_year").alias("fiscal_year"),
                    X.wave_of("wave_year").alias("wave"), "question",
                    X.blank_to_null("answer").alias("answer"))
            .where(F.col("fiscal_year").isNotNull() & F.col("wave").isNotNull()))
    latest = rows.groupBy("contact_key").agg(F.max(F.struct("fiscal_year", "wave")).alias("_m"))
    return (rows.join(latest, "contact_key")
            .where((F.col("fiscal_year") == F.col("_m.fiscal_year")) & (F.col("wave") == F.col("_m.wave")))
            .select("answer_id", "contact_key", "fiscal_year", "wave", "question", "answer"))


def _too_soon_answers(spark: SparkSession, data_dir: str, question: str) -> DataFrame:
    """Explanations why it was too soon to tell (any case and outer white space of the question)."""
    return (load_keyed(spark, data_dir, "survey_answer")
            .where((X.norm_text("question") == question.lower()) & X.blank_to_null("answer").isNotNull()))


def _target_market_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organisation's target markets at the latest snapshot with stage, start and
    age in complete months (null without a start, or if it lies ahead)."""
    s = latest_snapshot(spark, data_dir, "customer_market")
    age = F.when(F.col("tm_start") <= X.d(s), F.floor(F.months_between(X.d(s), "tm_start")).cast("int"))
    return target_markets_at(spark, data_dir, s).withColumn("tm_age_months", age)


def too_soon_target_markets(spark: SparkSession, data_dir: str, question: str = TOO_SOON_QUESTION) -> DataFrame:
    """Target markets of the organisation of everyone who explained why it was too soon to
    tell, and its engagement change code. Without target markets a respondent keeps one row."""
    who = _too_soon_answers(spark, data_dir, question).groupBy("org_key", "contact_key").agg(
        F.min_by("respondent_name", "answer_id").alias("respondent_name"))
    codes = cluster_pairs(spark, data_dir).select("org_key", "change_code")
    return (who.join(_target_market_details(spark, data_dir), "org_key", "left").join(codes, "org_key", "left")
            .select("org_key", "contact_key", "respondent_name", "market", "market_stage", "tm_start", "tm_age_months",
                    "change_code"))


def too_soon_list(spark: SparkSession, data_dir: str, question: str = TOO_SOON_QUESTION) -> DataFrame:
    """Respondents who explained why it was too soon to tell, one row per wave.

    ``answers`` maps every question they were asked in that wave to the answer (null if
    blank; the greatest of several), so any number of questions with any names fits.
    ``markets`` lists the organisation's target markets with stage, start and age.
    """
    keys = ["org_key", "contact_key", "wave_year"]
    who = _too_soon_answers(spark, data_dir, question).select(*keys).distinct()
    answers = (load_keyed(spark, data_dir, "survey_answer").join(who, keys, "left_semi")
               .groupBy(*keys, "question")
               .agg(F.max(X.blank_to_null("answer")).alias("answer"), F.max("respondent_name").alias("respondent_name"))
               .groupBy(*keys)
               .agg(F.max("respondent_name").alias("respondent_name"),
                    F.map_from_entries(F.sort_array(F.collect_list(F.struct("question", "answer")))).alias("answers")))
    codes = cluster_pairs(spark, data_dir).select("org_key", "change_code")
    markets = _target_market_details(spark, data_dir).groupBy("org_key").agg(F.sort_array(F.collect_list(
        F.struct("market", "market_stage", "tm_start", "tm_age_months"))).alias("markets"))
    return (answers.join(codes, "org_key", "left").join(markets, "org_key", "left")
            .select("org_key", "contact_key", "respondent_name", "wave_year", "answers", "change_code",
                    F.coalesce(F.size("markets"), F.lit(0)).alias("target_markets"), "markets"))


# --------------------------------------------------------------------------- sampling and keys

def _seeded(seed: int, *cols: str) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def sample_rows(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 7) -> DataFrame:
    """A repeatable random sample of ``n`` responses (top-n by a seeded hash;
    each task keeps only its own top n before the final merge)."""
    rows = load(spark, data_dir, "survey_response").select(
        "response_id", "contact_wave_year", "wave_year", "nps_code", "raw_score", "submitted_at")
    return (rows.orderBy(_seeded(seed, "response_id"), "response_id").limit(n))


def pick_one_per(df: DataFrame, key: str, id_col: str, seed: int) -> DataFrame:
    """One row per ``key`` chosen by a seeded hash of ``id_col`` (an aggregate,
    so a contact with many rows is reduced map-side)."""
    rest = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in rest])
    picked = df.groupBy(key).agg(
        F.min_by(row, F.struct(_seeded(seed, id_col), F.col(id_col))).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def sample_one_per_group(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """One randomly chosen response per contact, repeatable by seed."""
    rows = responses(spark, data_dir).select(
        "contact_key", "response_id", "wave", "fiscal_year", "nps_code", "raw_score")
    return pick_one_per(rows, "contact_key", "response_id", seed)


def random_uuid(salt: str, *cols: str) -> Column:
    """A version-4-format UUID text from a per-run salt and the row's key.

    The same row keeps its key if a task is retried (unlike ``uuid()``),
    while a new salt gives new keys on every run.
    """
    h = F.md5(F.concat_ws("\u0001", F.lit(salt), *[F.col(c).cast("string") for c in cols]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def surrogate_keys(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """A new random key per response and a shared random key per contact."""
    salt = salt or uuid.uuid4().hex
    rows = responses(spark, data_dir).select("response_id", "contact_key")
    return rows.select("response_id", "contact_key",
                       random_uuid(salt + ":row", "response_id").alias("row_key"),
                       random_uuid(salt + ":group", "contact_key").alias("group_key"))


def replay_wave(spark: SparkSession, data_dir: str, wave: int = 1, fiscal_year: int = 2022,
                source_year: int = 2021, seed: int = 7, salt: str | None = None) -> DataFrame:
    """A stand-in new wave: one seeded-random past answer per contact re-dated
    to the new wave, with new response keys."""
    salt = salt or uuid.uuid4().hex
    rows = (responses(spark, data_dir)
            .where((F.col("fiscal_year") == source_year) & F.col("nps_code").isNotNull())
            .select("contact_key", "response_id", "nps_code", "raw_score", "nps_category"))
    picked = pick_one_per(rows, "contact_key", "response_id", seed)
    label = f"wave {wave} - {fiscal_year}"
    return picked.select(
        "contact_key", F.lit(label).alias("wave_year"),
        F.concat(F.col("contact_key"), F.lit(f"-{label}")).alias("contact_wave_year"),
        random_uuid(salt, "response_id").alias("response_key"),
        "nps_code", "raw_score", "nps_category")
