"""The hand-derived golden case: every boundary, tie and null rule of the
features, imputation and quality checks on made-up rows."""

import pytest
from pyspark.sql import functions as F

from memberlens.config import NSF_STRICT_PATTERN
from memberlens.operators.quality import overall_passed, validate_features
from memberlens.plans.member_features import build_member_features, member_features_before_fill
from tests import fixtures as fx

# MemberID: (tenure, product_count, has_dd, logins, trend, nsf, swipe delta) after imputation
EXPECTED = {
    1: (4.0, 2.0, True, 3.0, 1000.0, 2.0, 1.0),
    2: (0.9966, 1.0, False, 2.0, -15.0, 1.5, -1.0),
    3: (2.4983, 0.0, True, 1.0, -60.0, 1.0, 0.0),
    4: (-0.0027, 1.0, False, 2.0, -7.5, 1.5, 0.0),
    5: (9.9986, 1.0, False, 2.0, 0.0, 1.5, 0.0),
}
FEATURES = ["tenure_years", "product_count", "has_direct_deposit", "login_freq_90d",
            "avg_balance_trend", "nsf_count_6m", "debit_swipe_delta"]


@pytest.fixture(scope="module")
def tables(spark):
    return fx.members(spark), fx.accounts(spark), fx.transactions(spark), fx.logins(spark)


def by_member(df):
    return {r["MemberID"]: tuple(r[c] for c in FEATURES) for r in df.collect()}


def test_golden_features(tables):
    build = build_member_features(*tables, as_of=fx.AS_OF)
    got = by_member(build.features)
    assert set(got) == set(EXPECTED)
    for member, values in EXPECTED.items():
        assert got[member] == pytest.approx(values), member
    stamps = build.features.select("feature_date", "pulled_at").distinct().collect()
    assert [tuple(r) for r in stamps] == [("2024-01-31", "2024-01-31T02:00:00.000000+00:00")]
    assert build.features.columns == ["MemberID", *FEATURES, "feature_date", "pulled_at"]


def test_golden_before_fill_has_nulls_where_expected(tables):
    before = by_member(member_features_before_fill(*tables, as_of=fx.AS_OF))
    assert before[3][0] is None  # null open date
    assert before[4][1] is None and before[4][4] is None  # no accounts
    assert before[2][5] is None and before[2][3] is None  # no fee, login just outside
    assert before[3][1] == 0.0  # only a null account type


def test_imputation_never_changes_non_null_values(tables):
    before = by_member(member_features_before_fill(*tables, as_of=fx.AS_OF))
    after = by_member(build_member_features(*tables, as_of=fx.AS_OF).features)
    for member, values in before.items():
        for b, a in zip(values, after[member]):
            if b is not None:
                assert a == b


def test_without_logins_the_login_column_stays_null(tables):
    members, accounts, transactions, _ = tables
    got = by_member(build_member_features(members, accounts, transactions, None, as_of=fx.AS_OF).features)
    assert all(v[3] is None for v in got.values())


def test_without_the_long_window_nsf_counts_the_90_days(tables):
    got = by_member(build_member_features(*tables, as_of=fx.AS_OF, long_window=False).features)
    assert all(v[5] == 1.0 for v in got.values())


def test_whole_word_nsf_pattern(tables):
    got = by_member(build_member_features(*tables, as_of=fx.AS_OF, nsf_pattern=NSF_STRICT_PATTERN).features)
    assert all(v[5] == 1.0 for v in got.values())


def test_zero_absent_counts(tables):
    got = by_member(build_member_features(*tables, as_of=fx.AS_OF, zero_absent=True).features)
    assert got[2][5] == 0.0 and got[4][1] == 0.0 and got[4][6] == 0.0
    assert got[3][0] == pytest.approx(2.4983)  # tenure is still median-filled


def test_no_members_gives_an_empty_table(spark, tables):
    members, accounts, transactions, logins = tables
    empty = build_member_features(members.limit(0), accounts, transactions, logins, as_of=fx.AS_OF).features
    assert empty.count() == 0


def test_golden_validation(tables):
    report = validate_features(build_member_features(*tables, as_of=fx.AS_OF).features)
    rows = {r["check"]: (r["status"], r["unexpected_count"], r["unexpected_percent"]) for r in report.collect()}
    assert rows["not_null"][0] == "PASS" and rows["unique"][0] == "PASS"
    assert rows["tenure_min"] == ("FAIL", 1, pytest.approx(20.0))
    assert rows["product_count_range"] == ("FAIL", 1, pytest.approx(20.0))
    assert rows["churn_score_range"] == ("SKIP", None, None)
    assert rows["overall"][:2] == ("FAIL", 2)
    assert not overall_passed(report)


def test_validation_of_ids_and_scores(spark):
    df = spark.createDataFrame(
        [(1, 5.0, 2.0, 0.0), (1, 5.0, 2.0, 1.0), (2, 5.0, 2.0, 1.01), (None, 5.0, 2.0, None)],
        "MemberID long, tenure_years double, product_count double, churn_score double",
    )
    rows = {r["check"]: (r["status"], r["unexpected_count"], r["unexpected_percent"]) for r in validate_features(df).collect()}
    assert rows["not_null"] == ("FAIL", 1, pytest.approx(25.0))
    assert rows["unique"] == ("FAIL", 2, pytest.approx(200 / 3))
    assert rows["churn_score_range"] == ("FAIL", 1, pytest.approx(100 / 3))


def test_a_missing_column_is_an_error_and_the_rest_still_run(spark, tables):
    features = build_member_features(*tables, as_of=fx.AS_OF).features.drop("tenure_years")
    rows = {r["check"]: r["status"] for r in validate_features(features).collect()}
    assert rows["tenure_min"] == "ERROR"
    assert rows["not_null"] == "PASS" and rows["product_count_range"] == "FAIL"
    assert rows["overall"] == "FAIL"


def test_input_order_and_partitioning_do_not_change_results(tables):
    members, accounts, transactions, logins = tables
    base = by_member(build_member_features(*tables, as_of=fx.AS_OF).features)
    shuffled = [t.repartition(5).orderBy(F.rand(seed=3)) for t in (members, accounts, transactions, logins)]
    assert by_member(build_member_features(*shuffled, as_of=fx.AS_OF).features) == base
