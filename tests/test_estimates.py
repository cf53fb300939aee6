"""Tests for approximate and statistical jobs, evaluated against ground truth or held-out data."""

import numpy as np
import pandas as pd
import pytest

from hearthlink.estimates.models import imputed_literacy
from hearthlink.estimates.rates import SAMPLE_KEY
from hearthlink.estimates.record_matching import (
    MEMBER,
    match_unlinked_records,
    unlinked_interviews,
)
from hearthlink.estimates.small_area import estimate_area_rates
from hearthlink.operators.wordings import build_answer_categories
from hearthlink.plans import codebooks, literacy, quality, weights
from hearthlink.plans.literacy_sql import SCORED_INTERVIEWS
from hearthlink.plans.persons_sql import MEMBERS, PERSON_KEY_SQL, PERSONS
from hearthlink.plans.quality_sql import COMPLETE_KEY_PREDICATE, ELIGIBLE_MEMBERS
from hearthlink.settings import CLUSTER_KEY, HOUSEHOLD_KEY, PERSON_KEY
from hearthlink.sources.sheets import read_sheet
from hearthlink.sources.tables import SCHEMAS
from tests.support.builders import PERSON_SCHEMA, make_df, make_person
from tests.support.compare import assert_rows, collect_sorted_rows, run_sql


def query_expected(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_survey_sizes_are_within_five_percent(spark, data_dir):
    persons_pdf = query_expected(PERSONS, data_dir)
    estimates = quality.approx_survey_sizes(spark, data_dir).collect()
    assert {row.survey_id for row in estimates} == {*persons_pdf["survey_id"], None}
    for survey_id, n_rows, *approx_counts in estimates:
        survey_pdf = (
            persons_pdf
            if survey_id is None
            else persons_pdf[persons_pdf["survey_id"] == survey_id]
        )
        keys = (CLUSTER_KEY, HOUSEHOLD_KEY, PERSON_KEY)
        exact_counts = [len(survey_pdf[key].dropna().drop_duplicates()) for key in keys]
        assert n_rows == len(survey_pdf)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_weight_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    samples = (
        query_expected(PERSONS, data_dir)
        .dropna(subset="weight")
        .groupby(SAMPLE_KEY)["weight"]
    )
    quantiles = weights.approx_weight_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * samples.ngroups
    for survey_id, module, percentile, n_rows, weight in quantiles:
        values = samples.get_group((survey_id, module))
        assert n_rows == len(values) and (values == weight).any()
        assert (values < weight).sum() <= n_rows * (percentile + 0.5) / 100 + 1
        assert (values <= weight).sum() >= n_rows * (percentile - 0.5) / 100 - 1


def test_bootstrap_matches_linearized_std_error_and_is_deterministic(spark, sample_dir):
    linearized_sql = f"""
        WITH clusters AS (
            SELECT survey_id, module, sum(weight) AS total, sum(weight * score) AS readers,
                   sum(readers) OVER whole / sum(total) OVER whole AS rate
            FROM ({SCORED_INTERVIEWS}) GROUP BY survey_id, module, cluster_no
            WINDOW whole AS (PARTITION BY survey_id, module))
        SELECT survey_id, module, rate, count(*) AS n,
               sqrt(sum((readers - rate * total) ^ 2)) / sum(total) AS error
        FROM clusters GROUP BY survey_id, module, rate"""
    bootstrap_df = literacy.literacy_bootstrap(spark, sample_dir)
    joined_pdf = bootstrap_df.toPandas().merge(
        query_expected(linearized_sql, sample_dir), how="outer", on=SAMPLE_KEY
    )
    assert np.allclose(joined_pdf["literacy_rate"], joined_pdf["rate"]) and joined_pdf[
        "n_clusters"
    ].equals(joined_pdf["n"])
    assert joined_pdf["std_error"].isna().equals(joined_pdf["n"] == 1)
    large_samples_pdf = joined_pdf[joined_pdf["n"] >= 30]
    assert len(large_samples_pdf) and np.allclose(
        large_samples_pdf["std_error"], large_samples_pdf["error"], rtol=0.25
    )
    assert (
        large_samples_pdf["rate"]
        .between(large_samples_pdf["ci_low"], large_samples_pdf["ci_high"])
        .all()
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert collect_sorted_rows(
        literacy.literacy_bootstrap(other_session, sample_dir)
    ) == collect_sorted_rows(bootstrap_df)


def test_model_coefficients_maximize_likelihood(spark, data_dir):
    train_pdf = query_expected(
        f"""SELECT score, 1 AS intercept, age / 10 AS age, (residence = 1)::INT AS town, schooling,
                   (module = 'men')::INT AS man
            FROM ({SCORED_INTERVIEWS}) s
            WHERE s.age BETWEEN 15 AND 59 AND residence IN (1, 2) AND schooling BETWEEN 0 AND 3""",
        data_dir,
    )
    model_pdf = literacy.literacy_model(spark, data_dir).toPandas()
    design_matrix = train_pdf[model_pdf["term"]].to_numpy(float)
    probabilities = 1 / (
        1 + np.exp(-design_matrix @ model_pdf["coefficient"].to_numpy())
    )
    assert np.abs(design_matrix.T @ (train_pdf["score"] - probabilities)).max() < 1e-6
    assert list(model_pdf["n_train"]) == [len(train_pdf)] * 5


def test_every_adult_member_has_a_prediction(spark, messy_dir):
    adults_sql = f"""
        SELECT {PERSON_KEY_SQL}, max(score) FROM (
            SELECT {PERSON_KEY_SQL} FROM ({MEMBERS}) WHERE {COMPLETE_KEY_PREDICATE} AND age BETWEEN 15 AND 97
        ) LEFT JOIN ({SCORED_INTERVIEWS}) USING ({PERSON_KEY_SQL}) GROUP BY ALL"""
    imputed_df = literacy.impute_literacy(spark, messy_dir).where(
        "p_literate BETWEEN 0 AND 1"
    )
    assert_rows(imputed_df.drop("p_literate"), run_sql(adults_sql, messy_dir))


def test_held_out_predictions_outperform_mean_baseline(spark, sample_dir, tmp_path):
    imputed_pdf = (
        literacy.impute_literacy(spark, sample_dir, str(tmp_path)).toPandas().dropna()
    )
    errors = imputed_pdf["p_literate"] - imputed_pdf["observed_score"]
    assert (errors**2).mean() <= 0.8 * imputed_pdf["observed_score"].var()
    assert abs(errors.mean()) <= 0.03
    report_df = read_sheet(
        spark, f"{tmp_path}/reports/imputation_error", "mean_squared_error double"
    )
    assert_rows(report_df, [(float((errors**2).mean()),)])


def test_predictions_have_no_label_leakage_within_cluster(spark):
    def predict_literacy(first_cluster_test: int) -> pd.Series:
        rows = [
            make_person(
                module, cluster, line_no=line, age=20, schooling=line % 3, test=test
            )
            for cluster in range(20)
            for line in range(9)
            for module, test in [
                ("hhm", None),
                ("wo", line % 2 if cluster else first_cluster_test),
            ]
        ]
        imputed_pdf = imputed_literacy(make_df(spark, rows, PERSON_SCHEMA)).toPandas()
        return imputed_pdf.set_index(["cluster_no", "line_no"])[
            "p_literate"
        ].sort_index()

    low_score_preds = predict_literacy(0)
    high_score_preds = predict_literacy(2)
    assert np.allclose(low_score_preds[0], high_score_preds[0], rtol=1e-12, atol=0)
    assert low_score_preds.mean() < high_score_preds.mean()


def test_every_eligible_member_has_a_response_propensity(spark, messy_dir):
    weights_df = weights.nonresponse_weights(spark, messy_dir).where(
        "p_response BETWEEN 0.05 AND 1 AND weight_factor <=> IF(interviewed, 1 / p_response, NULL)"
    )
    assert_rows(
        weights_df.drop("p_response", "weight_factor"),
        run_sql(ELIGIBLE_MEMBERS, messy_dir),
    )


def test_nonresponse_weights_recover_group_sizes(spark, sample_dir):
    covariates_sql = f"""
        SELECT {PERSON_KEY_SQL}, min(residence) AS place, min(age) < 25 AS young
        FROM ({MEMBERS}) GROUP BY ALL"""
    weights_pdf = weights.nonresponse_weights(spark, sample_dir).toPandas()
    groups = weights_pdf.merge(query_expected(covariates_sql, sample_dir)).groupby(
        ["module", "place", "young"]
    )
    large_groups = [group for _, group in groups if len(group) >= 1000]
    assert len(large_groups) >= 4
    for group in large_groups:
        assert group["p_response"].mean() == pytest.approx(
            group["interviewed"].mean(), abs=0.03
        )
        assert group["weight_factor"].sum() == pytest.approx(len(group), rel=0.07)


def test_small_area_estimates_outperform_direct_estimates(spark):
    rng = np.random.default_rng(0)
    true_rates, members, interviews = {}, [], []
    for survey, region, is_urban in np.ndindex(12, 10, 2):
        schooling = int(rng.integers(4))
        arcsine_rate = (
            0.4
            + 0.03 * survey
            + 0.1 * is_urban
            + 0.08 * schooling
            + rng.normal(0, 0.05)
        )
        rate = true_rates[str(survey), region, ["countryside", "town"][is_urban]] = (
            np.sin(arcsine_rate) ** 2
        )
        area = {"survey_id": str(survey), "region": region, "residence": 2 - is_urban}
        members.append(make_person("hhm", **area, sex=2, age=20, schooling=schooling))
        for cluster in range(rng.choice([0, 8, 15, 80])):
            interviews.append(
                make_person("wo", cluster, **area, test=2 * int(rng.random() < rate))
            )
    interviews += [
        make_person("wo", region=None, residence=1, test=2),
        make_person("wo", weight=None),
    ]

    input_dfs = make_df(spark, interviews, PERSON_SCHEMA), make_df(
        spark, members, PERSON_SCHEMA
    )
    areas_pdf = (
        estimate_area_rates(*input_dfs)
        .toPandas()
        .set_index(["survey_id", "region", "residence"])
    )
    ground_truth = pd.Series(true_rates).loc[areas_pdf.index]
    assert len(areas_pdf) == len(true_rates)
    mse = (
        areas_pdf[["literacy_rate", "direct_rate"]].sub(ground_truth, axis=0) ** 2
    ).mean()
    assert mse["literacy_rate"] < 0.5 * mse["direct_rate"]
    assert (
        0.88
        <= ground_truth.between(areas_pdf["ci_low"], areas_pdf["ci_high"]).mean()
        <= 0.995
    )
    assert areas_pdf.groupby("n_scored")["direct_share"].mean().is_monotonic_increasing


def test_survey_without_interviews_is_estimated_from_other_surveys(spark):
    members, interviews = [], []
    for survey, region in np.ndindex(6, 8):
        area = {"survey_id": str(survey), "region": region, "residence": 1}
        members.append(make_person("hhm", **area, sex=2, age=20, schooling=region % 2))
        n_literate = 10 + 10 * survey + 20 * (region % 2)
        interviews += [
            make_person("wo", n, **area, test=2 * (n < n_literate)) for n in range(100)
        ]
    interviews_df = make_df(spark, interviews, PERSON_SCHEMA).where("survey_id != '3'")
    areas_pdf = estimate_area_rates(
        interviews_df, make_df(spark, members, PERSON_SCHEMA)
    ).toPandas()
    areas_pdf["width"] = areas_pdf["ci_high"] - areas_pdf["ci_low"]
    unsampled_pdf = areas_pdf[areas_pdf["survey_id"] == "3"]
    sampled_pdf = areas_pdf[areas_pdf["survey_id"] != "3"]
    assert np.allclose(
        unsampled_pdf["literacy_rate"],
        0.4 + 0.2 * (unsampled_pdf["region"] % 2),
        atol=0.08,
    )
    assert (
        len(unsampled_pdf) == 8
        and unsampled_pdf["width"].min() > 2 * sampled_pdf["width"].max()
    )
    assert sampled_pdf["direct_share"].between(0, 1, inclusive="neither").all()


def test_every_area_with_eligible_members_has_an_estimate(spark, data_dir):
    expected_areas_sql = f"""
        SELECT DISTINCT survey_id, ['men', 'wo'][sex], region, ['town', 'countryside'][residence]
        FROM ({MEMBERS}) WHERE region NOTNULL AND residence IN (1, 2)
        AND age BETWEEN 15 AND CASE sex WHEN 1 THEN 59 WHEN 2 THEN 49 END"""
    areas_df = literacy.small_area_literacy(spark, data_dir).dropna(
        subset="literacy_rate"
    )
    assert set(collect_sorted_rows(run_sql(expected_areas_sql, data_dir))) <= {
        row[:4] for row in collect_sorted_rows(areas_df)
    }


def test_linkage_recovers_missing_clusters_matches_young_members_and_reports_unlinked(
    spark,
):
    members = [
        make_person("hhm", n, sex=2, age=12 + n % 35, schooling=n % 4)
        for n in range(400)
    ]
    interviews = [member | {"module": "wo"} for member in members]
    for interview in interviews[:40]:
        interview["line_no"] = 9
    interviews[1] |= {"cluster_no": None, "case_id": "1   1  9"}
    interviews[2] |= {"cluster_no": None, "case_id": "torn"}
    interviews[3] |= {"cluster_no": 999}
    input_dfs = make_df(spark, interviews, PERSON_SCHEMA), make_df(
        spark, members, PERSON_SCHEMA
    )
    links_df = match_unlinked_records(*input_dfs)
    assert_rows(links_df.select("cluster_no"), zip([0, 1, *range(4, 40)]))
    unlinked_df = unlinked_interviews(*input_dfs, links_df).select(
        "cluster_no", "reason"
    )
    assert_rows(unlinked_df, [(None, "no_cluster"), (999, "no_probable_member")])


def test_interviews_with_invalid_keys_link_to_correct_members(spark):
    rng = np.random.default_rng(0)
    error_rates = {
        "none": 0.5,
        "absent": 0.36,
        "line": 0.08,
        "household": 0.03,
        "unlisted": 0.03,
    }
    members, interviews, n_recoverable = [], [], 0
    for cluster, household, line in np.ndindex(60, 10, 4):
        sex, age, schooling = (
            int(rng.integers(*bounds)) for bounds in [(1, 3), (15, 50), (0, 4)]
        )
        member = make_person(
            "hhm", cluster, household, line, sex=sex, age=age, schooling=schooling
        )
        error_type = rng.choice(list(error_rates), p=list(error_rates.values()))
        if error_type != "unlisted":
            members.append(member)
        if error_type != "absent":
            overrides = {
                "line": {"line_no": 99},
                "household": {"household_no": None},
            }.get(error_type, {})
            overrides["age"] = age + int(rng.choice([0] * 8 + [1, -2]))
            identifiers = {
                "module": ["men", "wo"][sex - 1],
                "case_id": f"{household} {line}",
            }
            interviews.append(member | overrides | identifiers)
        n_recoverable += error_type in ("line", "household")

    input_dfs = make_df(spark, interviews * 2, PERSON_SCHEMA), make_df(
        spark, members, PERSON_SCHEMA
    )
    links = match_unlinked_records(*input_dfs).collect()
    n_correct = sum(
        row.case_id == f"{row.member_household_no} {row.member_line_no}"
        for row in links
    )
    assert n_correct >= 0.9 * len(links) and n_correct >= 0.85 * n_recoverable
    mean_probability = np.mean([row.match_probability for row in links])
    assert mean_probability == pytest.approx(n_correct / len(links), abs=0.07)


def test_linkage_uses_next_best_member_on_conflict_and_skips_ambiguous_matches(spark):
    def make_member(household, line, age, cluster=1):
        return make_person(
            "hhm", cluster, household, line, sex=2, age=age, schooling=age % 2
        )

    def make_interview(household, line, age, cluster=1):
        return make_person("wo", cluster, household, line, age=age, schooling=age % 2)

    members = [make_member(n, 1, 15 + n % 35, cluster=n + 2) for n in range(400)]
    interviews = [
        make_interview(n, 1 + (n < 40), 15 + n % 35 + 2 * (n % 7 == 0), n + 2)
        for n in range(400)
    ]
    members += [
        make_member(1, 1, 30),
        make_member(1, 2, 32),
        make_member(2, 1, 45),
        make_member(2, 2, 45),
    ]
    interviews += [
        make_interview(1, 8, 30),
        make_interview(1, 9, 30),
        make_interview(2, 9, 45),
    ]
    input_dfs = make_df(spark, interviews, PERSON_SCHEMA), make_df(
        spark, members, PERSON_SCHEMA
    )
    links_df = match_unlinked_records(*input_dfs).where("cluster_no = 1")
    assert_rows(
        links_df.select("member_household_no", "member_line_no"), [(1, 1), (1, 2)]
    )


def test_links_are_one_to_one(spark, data_dir):
    links_pdf = quality.probabilistic_linkage(spark, data_dir).toPandas()
    assert not links_pdf.duplicated(MEMBER).any()
    assert not links_pdf.duplicated(
        [*PERSON_KEY, "module", "case_id", "age", "schooling"]
    ).any()
    assert links_pdf["match_probability"].between(0.5, 1).all()


def test_small_area_confidence_intervals_contain_estimates(spark, data_dir):
    areas_pdf = literacy.small_area_literacy(spark, data_dir).toPandas()
    assert (
        len(areas_pdf)
        and areas_pdf["literacy_rate"]
        .between(areas_pdf["ci_low"], areas_pdf["ci_high"])
        .all()
    )


def test_equivalent_labels_map_to_same_category(spark):
    def make_codebooks(
        n_surveys: int, var_name: str, *labels: str | None
    ) -> list[dict]:
        value_labels = list(enumerate(labels))
        return [
            {
                "survey_id": f"{labels}{n}",
                "var_name": var_name,
                "value_labels": value_labels,
            }
            for n in range(n_surveys)
        ]

    rows = make_codebooks(9, "v155", "nothing", "all", "no card", "blind", None)
    rows += make_codebooks(4, "MV155", "rien", "tout", "Not tested", "Not tested", " ")
    rows += make_codebooks(1, "v155", "ALL ", "nothing")
    categories_df = build_answer_categories(
        make_df(spark, rows * 2, SCHEMAS["codebooks"])
    )
    assert_rows(
        categories_df.drop("var_name"),
        [
            ("nothing", "test", 0, "nothing", 0, 10),
            ("rien", "test", 0, "nothing", 0, 4),
            ("all", "test", 1, "all", 1, 9),
            ("ALL ", "test", 1, "all", 1, 1),
            ("tout", "test", 1, "all", 1, 4),
            ("no card", "test", 2, "not tested", 2, 9),
            ("blind", "test", 2, "not tested", 3, 9),
            ("Not tested", "test", 2, "not tested", None, 4),
        ],
    )


def test_each_label_has_one_category(spark, data_dir):
    categories_pdf = codebooks.harmonize_answer_labels(spark, data_dir).toPandas()
    assert (
        len(categories_pdf)
        and not categories_pdf.duplicated(["var_name", "value_label"]).any()
    )
