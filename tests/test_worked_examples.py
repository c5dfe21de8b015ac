"""Queries over small made-up tables, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.functions import exprs as X
from cohortlens.plans import contact_list, engagement, load_check, outcomes, status, survey, survey_reports
from cohortlens.sources.tables import SCHEMAS, load
from tests.test_histories import save

EARLY = dt.date(2020, 6, 10)


@pytest.fixture()
def tables(spark, scratch_dir):
    """Writes the given tables and leaves the others empty."""
    def write(**rows):
        for table in SCHEMAS:
            save(spark, scratch_dir, table, rows.get(table, []))
        return scratch_dir
    return write


def org(key, date, **more):
    return {"org_key": key, "snapshot_date": date, "org_name": f"{key} Ltd ", "sector": "Food", "segment": "Focus", **more}


def act(number, key, date, **more):
    return {"action_id": number, "org_key": key, "snapshot_date": date, "status": "Agreed", "market": "Peru",
            "start_date": date - dt.timedelta(30), **more}


def result(df, *columns):
    return sorted((tuple(row[c] for c in columns or df.columns) for row in df.collect()), key=repr)


def test_engagement_panel(spark, tables):
    folder = tables(
        organisation=[org("a", X.PREV, segment="Grow", entry_date=None), org("A", X.POST, entry_date=EARLY),
                      org("b", X.POST), org("c", X.PREV), org("c", X.POST, segment="Grow")],
        action=[act(1, "a", X.PREV), act(1, "A", X.PREV), act(1, "a", X.POST), act(2, "a", X.POST, status=" On Hold"),
                act(3, "a", X.POST, service_type="Visit"), act(4, "a", X.POST, start_date=dt.date(2019, 1, 1)),
                act(5, "a", X.POST, start_date=EARLY, end_date=X.POST, service_type="Visit"), act(6, "c", X.POST)],
        objective=[{"objective_id": 1, "org_key": "a", "status": "Open", "objective_count": 3, "created_on": EARLY,
                    "snapshot_date": X.POST}],
        fund=[{"fund_id": n, "org_key": "b", "fund_type": "IGF-x", "status": s, "snapshot_date": X.POST}
              for n, s in enumerate(["Active", "Closed", "Active"])])
    measures = ["actions_all", "actions_aftr", "service_actions_all", "service_actions_aftr", "objectives_all",
                "objectives_aftr", "active_funds"]
    assert result(engagement.engagement_panel(spark, folder), "org_key", "snapshot_date", "segment", "cohort", *measures) == [
        ("A", X.PREV, "Grow", "Cohort 2", 1, 0, 0, 0, None, None, None),
        ("A", X.POST, "Focus", "Cohort 2", 3, 2, 2, 1, 3, 0, None),
        ("B", X.POST, "Focus", "undefined", None, None, None, None, None, None, 2)]


def test_actions_of_one_organisation_are_joined_by_date(spark, tables):
    """What reaches the join by organisation grows with the dates, not with the actions."""
    folder = tables(action=[act(n, "a", X.POST, start_date=X.POST - dt.timedelta(n % 5)) for n in range(2000)])
    assert engagement._dated_measures(spark, folder, [X.POST], 12, ["actions"]).count() == 5


def test_clusters_read_two_tables_once(spark, tiny):
    plan = engagement.cluster_transition(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


@pytest.mark.parametrize("actions, cuts, labels", [
    ([0, 1, 1, 2, 5, 9], (1, 5), "LMMMHH"),  # ranks 17, 42, 42, 67, 83, 100: the 67 is just below
    ([3, 3, 3], (3, None), "MMM"),  # all rank at 67 exactly two thirds: none reaches the upper cut
])
def test_cluster_cuts_from_ranks(spark, tables, actions, cuts, labels):
    keys = "ABCDEF"[: len(actions)]
    folder = tables(
        organisation=[org(k, d) for k in keys for d in (X.PREV, X.POST)],
        action=[act(100 * at + n, k, d) for at, (k, count) in enumerate(zip(keys, actions)) for n in range(count)
                for d in (X.PREV, X.POST)])
    found = engagement.cluster_thresholds_by_quantile(spark, folder)
    assert result(found, "org_key", "snapshot_date", "low_cut", "high_cut", "change_code") == sorted(
        ((k, d, *cuts, label * 2) for k, label in zip(keys, labels) for d in (X.PREV, X.POST)), key=repr)


def test_load_check_compares_with_the_last_snapshot_before_a_gap(spark, tables):
    jan, feb, mar = (dt.date(2021, month, 2) for month in (1, 2, 3))
    folder = tables(
        organisation=[org("a", jan), org("A", jan), org("a", feb), org("b", mar)],
        action=[act(1, "a", jan), act(2, "A", jan), act(2, "a", jan), act(2, "a", mar), act(3, "b", mar), act(3, "b", mar),
                act(4, "b", mar)])
    columns = ["source_table", "snapshot_date", "row_count", "entities", "repeated_rows", "added", "gone", "orphans"]
    assert result(load_check.snapshot_load_check(spark, folder), *columns) == [
        ("action", jan, 3, 2, 1, None, None, 0), ("action", mar, 4, 3, 1, 2, 1, 1),
        ("organisation", jan, 2, 1, 1, None, None, 0), ("organisation", feb, 1, 1, 0, 0, 0, 0),
        ("organisation", mar, 1, 1, 0, 1, 1, 0)]


def test_load_check_of_missing_and_shared_keys(spark, tables):
    jan, feb = (dt.date(2021, month, 2) for month in (1, 2))
    folder = tables(
        organisation=[org("a", jan), org(None, jan), org("a", feb)],
        action=[act(None, "a", jan), act(None, None, jan), act(1, None, jan), act(2, "a", jan), act(2, "zz", jan),
                act(None, None, feb), act(2, "zz", feb), act(2, "A", feb), act(2, "a", feb), {**act(3, "a", feb), "snapshot_date": None}])
    columns = ["source_table", "snapshot_date", "row_count", "entities", "added", "gone", "orphans"]
    assert result(load_check.snapshot_load_check(spark, folder), *columns) == [
        ("action", jan, 5, 3, None, None, 2), ("action", feb, 4, 2, 0, 1, 2),
        ("organisation", jan, 2, 2, None, None, 0), ("organisation", feb, 1, 1, 0, 1, 0)]


def test_load_check_sorts_nothing_where_it_reads(spark, tiny):
    """What the reading tasks would sort grows with the extract, so they only pass their rows on."""
    above = []
    for line in load_check.snapshot_load_check(spark, tiny)._jdf.queryExecution().executedPlan().toString().splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        above = [(d, name) for d, name in above if d < depth] + [(depth, operator)]
        if operator.startswith("FileScan"):
            names = [name for _, name in above]
            reading = names[max(i for i, name in enumerate(names) if name.startswith("Exchange")):]
            assert not any(name.startswith("Sort") for name in reading)
    assert above


def test_load_check_counts_add_up(spark, sf001):
    rows = load_check.snapshot_load_check(spark, sf001).select("source_table", "snapshot_date", "entities", "added", "gone")
    rows = sorted(map(tuple, rows.collect()), key=lambda row: row[:2])
    assert len({row[0] for row in rows}) == 5
    for (table, _, before, *_), (same, _, now, added, gone) in zip(rows, rows[1:]):
        assert now == before + added - gone if table == same else added is None


def test_market_ranking_of_a_large_organisation(spark, tables):
    markets = [f"M{n:05d}" for n in range(3000)]
    target = {"org_key": "a", "target_flag": "Target Market", "snapshot_date": X.POST, "tm_start": EARLY}
    folder = tables(
        organisation=[org("a", X.POST), org("b", X.POST), org("c", X.POST, segment="Grow")],
        customer_market=[{**target, "market": m} for m in markets] + [{**target, "market": "No", "target_flag": "Customer Market"}],
        market=[{"market": "M00007", "region": "South"}],
        action=[act(n, "A", X.POST, market=f" {markets[n % 10]}", end_date=X.POST, status=s)
                for n, s in enumerate(["Agreed"] * 17 + ["Withdrawn "] * 3)])
    found = result(contact_list.contact_list_market_ranking(spark, folder), "org_key", "action_rank", "market", "actions",
                   "target_markets", "region")
    ranked = sorted(markets, key=lambda m: (-(2 if m < "M00007" else m < "M00010"), m))
    amount = lambda m: 2 if m < "M00007" else 1 if m < "M00010" else None
    assert found == sorted([("A", at, m, amount(m), 3000, "South" if m == "M00007" else None)
                            for at, m in enumerate(ranked, 1)] + [("B", 1, None, None, None, None)], key=repr)


def test_group_members(spark, tables):
    member = {"member_id": 1, "group_key": 5, "group_name": "Wool ", "group_status": "active", "primary_org_key": "A",
              "member_name": "One", "member_status": " coalition Member"}
    folder = tables(
        organisation=[org("a", X.POST), org("b", X.POST)],
        customer_group=[member, member, {**member, "member_id": 2, "member_name": "One "}, {**member, "member_name": "one"},
                        {**member, "member_name": "Past", "member_status": "Former member"},
                        {**member, "member_name": "Unknown", "member_status": None},
                        {**member, "primary_org_key": "b", "group_status": "Closed"}])
    assert result(contact_list.contact_list_group_members(spark, folder), "org_key", "group_name", "member_name") == [
        ("A", "Wool", "One"), ("A", "Wool", "one"), ("B", None, None)]


def test_support_of_status_cohorts(spark, tables):
    lights = {"a": ("Red", "Green"), "b": ("Red", "Green"), "c": ("Green", "Red")}
    folder = tables(
        organisation=[org(k, d, traffic_light=light) for k, pair in lights.items() for d, light in zip((X.PREV, X.POST), pair)],
        action=[act(n, "a", X.POST, service_type=f"S{n % 7}") for n in range(20)] + [act(50, "b", X.POST), act(51, "b", X.PREV)],
        fund=[{"fund_id": 1, "org_key": "b", "fund_type": "IGF-x", "status": "Active", "snapshot_date": X.POST, "amount_approved": Decimal(10)}])
    found = status.status_cohort_unused_support(spark, folder)
    items = [("service", f"S{n}", n + 1) for n in range(5)] + [(k, None, None) for k in ("clinics", "funds", "other actions")]
    used = {("A", f"S{n}"): 3 for n in range(5)} | {("B", "funds"): 1, ("B", "other actions"): 1}
    expected = [("better", k, *item, used.get((k, item[1] or item[0]), 0), 3 if k == "A" else 6) for k in "AB" for item in items]
    expected += [("worse", "C", *item, 0, 3) for item in items[5:]]
    assert result(found, "status_cohort", "org_key", "kind", "service_type", "service_rank", "used", "unused_items") == sorted(
        expected, key=repr)
    changes = {row[:2]: row[2:] for row in result(status.status_cohort_changes(spark, folder), "status_cohort", "measure",
                                                 "customers", "mean_pre", "mean_post", "mean_change")}
    assert len(changes) == 8 and changes["better", "services"] == (2, 0, 10, 10)
    assert changes["better", "other actions"] == (2, 0.5, 0.5, 0) and changes["better", "fund amount"] == (2, 0, 5, 5)
    assert changes["worse", "services"] == (1, 0, 0, 0)


def test_promoter_positions_also_without_a_label(spark, sf001):
    places = {}
    for label, place, total, key in sorted(result(survey.nps_matrix_by_intensity(spark, sf001), "label", "position", "nps_sum",
                                                  "contact_key"), key=lambda row: row[1]):
        places.setdefault(label, []).append((place, -total, key))
    assert None in places and len(places) > 2
    for rows in places.values():
        assert [row[0] for row in rows] == list(range(1, len(rows) + 1)) and rows == sorted(rows, key=lambda row: row[1:])


def test_too_soon_list_takes_any_question(spark, tables):
    """Answers are made up; one question bears the name of a column."""
    said = {"org_key": "a", "contact_key": "C1", "respondent_name": "Ann", "wave_year": "wave 1 - 2021"}
    asked = ["markets", "org_key", *[f"Question {n}" for n in range(300)]]
    target = {"org_key": "A", "market": "Peru", "target_flag": "Target Market", "snapshot_date": dt.date(2021, 5, 2)}
    folder = tables(
        survey_answer=[{**said, "answer_id": n, "question": q, "answer": f"{n}"} for n, q in enumerate(asked)]
        + [{**said, "answer_id": 900, "question": " too soon to tell Why", "answer": "New"},
           {**said, "answer_id": 901, "question": "Blank", "answer": " "},
           {**said, "contact_key": "C2", "answer_id": 902, "question": "Too soon to tell why", "answer": "\n"}],
        customer_market=[{**target, "tm_start": dt.date(2021, 2, 3)}, {**target, "market": "Chile", "tm_start": dt.date(2021, 6, 1)}])
    row, = survey.too_soon_list(spark, folder).collect()
    assert row.contact_key == "C1" and row.answers == {q: f"{n}" for n, q in enumerate(asked)} | {
        " too soon to tell Why": "New", "Blank": None}
    assert [(m.market, m.tm_age_months) for m in row.markets] == [("Chile", None), ("Peru", 2)]
    assert result(survey.too_soon_target_markets(spark, folder), "contact_key", "market", "tm_age_months") == [
        ("C1", "Chile", None), ("C1", "Peru", 2)]


def test_contact_response_rate(spark, tables):
    invited = [("C1", 2020, 1, 0), ("C1", 2020, 1, 1), ("C1", 2021, 3, 0), ("C2", 2021, 3, 0)]
    answered = ["C1-wave 1 - 2020", "C1-wave 1 - 2020", "C3-wave 1 - 2020", "C2-wave 1 - 2020"]
    folder = tables(
        survey_invite=[{"invite_id": n, "contact_key": c, "fiscal_year": y, "wave": w, "is_duplicate": d}
                       for n, (c, y, w, d) in enumerate(invited)],
        survey_response=[{"response_id": n, "contact_wave_year": a, "wave_year": a[3:]} for n, a in enumerate(answered)])
    assert load(spark, folder, "survey_response").count() == 4
    assert result(survey.contact_response_rate(spark, folder), "contact_key", "total_responses", "invites_count",
                  "response_rate") == [("C1", 1, 2, 0.5), ("C2", 0, 1, 0.0)]


def test_outcome_revisions_of_a_moved_outcome(spark, tables):
    jan, feb = dt.date(2021, 1, 2), dt.date(2021, 2, 2)

    def outcome(number, date, amount, approved=dt.date(2020, 8, 1)):
        return {"outcome_id": number, "org_key": "a", "snapshot_date": date, "stage": "Deal", "status": "Complete",
                "approval_date": approved, "amount": None if amount is None else Decimal(amount)}

    folder = tables(outcome=[
        outcome(1, jan, 5), outcome(1, feb, 7), outcome(2, jan, None), outcome(2, feb, 0), outcome(3, jan, 4), outcome(3, jan, 4),
        outcome(3, feb, 4, dt.date(2020, 6, 30)), outcome(4, feb, None), outcome(5, jan, None), outcome(5, feb, None)])
    assert result(outcomes.outcome_revisions(spark, folder)) == [
        (2020, jan, 0, 0, None, None, None, None), (2020, feb, 1, 4, 1, 0, 0, 4),
        (2021, jan, 4, 9, None, None, None, None), (2021, feb, 4, 7, 1, 1, 2, -2)]


def test_latest_service_before_an_outcome(spark, tables):
    approved, s = dt.date(2021, 3, 10), X.POST
    deal = {"org_key": "a", "snapshot_date": s, "stage": "Deal", "status": "Complete", "approval_date": approved}
    day = lambda back: approved - dt.timedelta(back)
    folder = tables(
        outcome=[{**deal, "outcome_id": 1}, {**deal, "outcome_id": 2}, {**deal, "outcome_id": 3, "org_key": "b"}],
        action=[act(n, k, s, service_type=t, start_date=d) for n, (k, t, d) in enumerate([
            ("A", "Visit", day(30)), ("a", "Visit", day(90)), ("a", "Visit", approved), ("a", "Late", approved),
            ("a", "Old", day(366)), ("a", "Year", day(365)), ("b", "Old", day(500))])])
    assert result(outcomes.services_before_outcomes(spark, folder)) == sorted([
        ("Deal", "Visit", 2, 1, 2 / 3, 30.0), ("Deal", "Year", 2, 1, 2 / 3, 365.0), ("Deal", None, 1, 1, 1 / 3, None)], key=repr)


def test_response_propensity(spark, sf001):
    rows = survey_reports.response_propensity(spark, sf001).collect()
    off = lambda guess: sum((guess(r) - r.responded) ** 2 for r in rows) / len(rows)
    assert rows and all(0 <= r.probability <= 1 for r in rows) and len({r.contact_key for r in rows}) == len(rows)
    assert off(lambda r: r.probability) <= 1.02 * off(lambda r: (r.earlier_responses + 1) / (r.earlier_invites + 2))


def test_response_propensity_ignores_the_latest_wave(spark, sf001, tables):
    folder = tables()
    whole = {r.contact_key: r.probability for r in survey_reports.response_propensity(spark, sf001).collect()}
    source = f"{folder}/without"
    load(spark, sf001, "survey_invite").write.parquet(f"{source}/survey_invite.parquet")
    load(spark, sf001, "survey_response").where("wave_year <> 'wave 3 - 2021'").write.parquet(f"{source}/survey_response.parquet")
    without = {r.contact_key: r.probability for r in survey_reports.response_propensity(spark, source).collect()}
    assert without == whole
    assert survey_reports.response_propensity(spark, folder).count() == 0
