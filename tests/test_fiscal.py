from functools import reduce
from itertools import product

import pytest
from pyspark.sql import DataFrame

from powerpanel.functions import stats
from powerpanel.operators import fiscal


def _ratios(spark, rows):
    return spark.createDataFrame(rows, "state_name string, fin_year string, days_reported bigint, "
                                       "peak_to_avg_ratio double, region_code string")


def test_pairs_use_the_two_latest_years(spark):
    rows = [("A", "2021-2022", 365, 1.0, "NR"), ("A", "2022-2023", 365, 1.5, "NR"), ("A", "2023-2024", 366, 1.25, "NR"),
            ("B", "2022-2023", 365, 2.0, "SR"), ("B", "2023-2024", 366, None, "SR"),
            ("C", "2023-2024", 366, 1.0, "SR"), ("D", "2022-2023", 365, 1.0, "SR"), ("D", "2023-2024", 366, 0.5, "SR")]
    got = {r.state_name: r for r in fiscal.paired_fy_diffs(_ratios(spark, rows)).collect()}
    assert set(got) == {"A", "D"}
    assert (got["A"].prior_year, got["A"].recent_year, got["A"].diff) == ("2022-2023", "2023-2024", -0.25)


def _diffs(spark, values, region="NR"):
    return spark.createDataFrame([(f"s{i}", float(v), region) for i, v in enumerate(values)],
                                 "state_name string, diff double, region_code string")


def test_qq_points(spark):
    values = [0.3, -0.1, 0.2, 0.2, 0.5]
    got = fiscal.qq_points(_diffs(spark, values)).collect()
    mean = sum(values) / 5
    sd = (sum((v - mean) ** 2 for v in values) / 5) ** 0.5
    assert [r.sample for r in got] == sorted(values)
    for r in got:
        assert r.theoretical == pytest.approx(stats.norm_ppf(r.i / 6))
        assert r.line == pytest.approx(mean + sd * r.theoretical)
    assert fiscal.qq_points(_diffs(spark, [0.1])).count() == 0


# Differences, with W and p of Shapiro and Wilk, t and its p, and W+ and its p.
STUDIES = {
    "three": ([1, 2, 4], 0.9642857143, 0.636886845, 2.645751311, 0.05904144816, 6, 0.125),
    "four": ([0.1, 0.5, 0.2, 0.9], 0.9281416899, 0.5835205793, 2.365068368, 0.04947229848, 10, 0.0625),
    "five": ([3, -1, 2, 2, 5], 0.9513880412, 0.7471007622, 2.269126742, 0.04290518922, 14, 0.03912409322),
    "eight": ([0.12, 0.3, -0.05, 0.21, 0.18, 0.09, 0.25, 0.02], 0.9778025471, 0.951224373, 3.353490963, 0.006096190379, 34, 0.01171875),
    "skewed": ([1.25 ** i for i in range(30)], 0.6873107584, 1.025203471e-06, 3.51919206, 0.0007246976653, 465, 9.313225746e-10),
    "ties": ([1, 1, -2, 3, 3, 3, 0], 0.865617523, 0.169862412, 1.8, 0.06097621069, 18, 0.05541405843),
    "one": ([0.4], None, None, None, None, 1, 0.5), "zeros": ([0.0, 0.0], None, None, None, None, None, None),
}


def test_studies_of_many_groups(spark):
    diffs = reduce(DataFrame.unionByName, [_diffs(spark, values, group) for group, (values, *_) in STUDIES.items()])
    got = {r.group_key: r for r in fiscal.paired_study(diffs, "region_code").collect()}
    assert set(got) == set(STUDIES)
    for group, (values, *want) in STUDIES.items():
        r = got[group]
        assert r.n == len(values) and r.n_nonzero == sum(v != 0 for v in values)
        for value, expected in zip((r.w, r.sw_p, r.t_stat, r.t_p, r.w_stat, r.w_p), want):
            assert value == (None if expected is None else pytest.approx(expected, rel=1e-6)), group


def test_signed_ranks_equal_a_count_of_all_signs(spark):
    values = [0.5, -1.0, 2.0, 3.0, -4.0, 6.0, 7.0, 0.0]
    row = fiscal.wilcoxon_test(_diffs(spark, values)).first()
    hits = sum(sum(r for r, up in zip(range(1, 8), signs) if up) >= row.w_stat for signs in product([0, 1], repeat=7))
    assert (row.n, row.w_stat, row.p_value) == (7, 21.0, hits / 2 ** 7)


def test_decision_and_per_region_study(spark):
    values = [0.12, 0.3, -0.05, 0.21, 0.18, 0.09, 0.25, 0.02]
    d = _diffs(spark, values).unionByName(_diffs(spark, [0.4], "SR"))
    sw = fiscal.shapiro_normality(_diffs(spark, values)).first()
    assert sw.n == 8 and sw.normal
    decision = fiscal.paired_test_decision(_diffs(spark, values)).first()
    assert decision.test_name == "paired_t"
    assert decision.reject == (decision.p_value < 0.05)
    by_region = {r.region_code: r for r in fiscal.fy_ratio_shift_test(d).collect()}
    assert by_region["NR"].n_pairs == 8 and by_region["NR"].statistic == pytest.approx(decision.statistic)
    sr = by_region["SR"]
    assert (sr.n_pairs, sr.normal, sr.test_name, sr.reject) == (1, None, "wilcoxon", False)
    empty = fiscal.paired_t_test(_diffs(spark, []).limit(0)).first()
    assert (empty.n, empty.t_stat, empty.p_value) == (0, None, None)
