"""Tests for credit job results and output files not covered by the SQL reference queries."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith.operators.blending import ScoreMismatch
from foldsmith.plans.credit import (
    accounts,
    applicants,
    bureau,
    ingest,
    matrix,
    validation,
)
from foldsmith.plans.credit.applicants import KEY, EXTERNAL_SCORES
from foldsmith.plans.credit.exploration import credit_feature_correlations
from foldsmith.plans.credit.repeats import repeat_applicant_links
from tests.support import (
    read_pandas_df,
    fit_predict_logistic,
    pairwise_auc,
    read_csv_output,
    read_json_report,
)

MIN_AUC = 0.68


def by_key(rows):
    return (
        (rows if isinstance(rows, pd.DataFrame) else rows.toPandas())
        .set_index(KEY)
        .sort_index()
    )


def assert_csv_matches_scores(output_dir, scores):
    submission = read_csv_output(output_dir)
    assert list(submission) == ["SK_ID_CURR", "TARGET"]
    pd.testing.assert_series_equal(
        submission.set_index("SK_ID_CURR").TARGET.sort_index(),
        scores,
        check_names=False,
    )


def test_feature_matrix_contains_all_block_columns(spark, awkward, tmp_path):
    matrix.credit_feature_matrix(spark, awkward, str(tmp_path))
    features = by_key(
        pd.read_parquet(tmp_path / "credit_feature_matrix" / "matrix.parquet")
    )

    narrow_jobs = [
        applicants.applicant_ratio_features,
        applicants.applicant_row_statistics,
        accounts.installment_features,
        applicants.applicant_codes_and_classes,
        applicants.applicant_cleaning,
        accounts.pos_balance_features,
    ]
    blocks = [job(spark, awkward).drop("origin") for job in narrow_jobs]
    for job in (
        bureau.bureau_features,
        bureau.bureau_history_features,
        accounts.previous_application_features,
        accounts.card_balance_features,
    ):
        job(spark, awkward, str(tmp_path))
        blocks.append(pd.read_parquet(tmp_path / job.__name__ / "wide.parquet"))
    for block in map(by_key, blocks):
        pd.testing.assert_frame_equal(
            features[block.columns], block.reindex(features.index), check_dtype=False
        )

    assert not set(applicants.RARE_DOCUMENTS) & set(features)
    assert all(kind in "if" for kind in features.dtypes.map(lambda dtype: dtype.kind))
    organization_types = by_key(
        read_pandas_df(awkward, "applications")
    ).organization_type[features.index]
    np.testing.assert_array_equal(
        features.filter(regex="^organization_type_").sum(axis=1),
        organization_types.notna(),
    )
    np.testing.assert_allclose(
        features.filter(regex="^pos_name_").sum(axis=1), features.pos_count.notna()
    )
    np.testing.assert_allclose(
        features.filter(regex="^cc_name_.*_sum$").sum(axis=1),
        features.cc_count.fillna(0),
    )
    report = read_json_report(tmp_path / "credit_feature_matrix" / "blocks.json")
    assert sum(block["columns"] for block in report.values()) == features.shape[1] - 1
    assert report["cards"]["rows"] == features.cc_count.count()


def test_feature_matrix_links_repeat_applicants_and_correlations_match_pandas(
    spark, small, tmp_path
):
    matrix.credit_feature_matrix(spark, small, str(tmp_path), link_repeats=True)
    features = by_key(
        pd.read_parquet(tmp_path / "credit_feature_matrix" / "matrix.parquet")
    )
    links = by_key(repeat_applicant_links(spark, small)).reindex(features.index)
    for target_col in ("prev_target", "succ_target"):
        np.testing.assert_array_equal(features.pop(target_col), links[target_col])

    actual = (
        credit_feature_correlations(spark, small)
        .toPandas()
        .set_index(["against", "feature"])
        .correlation
    )
    expected = (
        features.corr().loc[["target", *EXTERNAL_SCORES]].drop(columns="target").stack()
    )
    expected = expected.drop([(score, score) for score in EXTERNAL_SCORES])
    assert actual.to_dict() == pytest.approx(expected.to_dict(), abs=1e-9)


def test_feature_matrix_respects_row_limit(spark, tiny):
    first_ids = read_pandas_df(tiny, "applications")[KEY].nsmallest(30)
    actual = by_key(matrix.credit_feature_matrix(spark, tiny, row_limit=30))
    assert len(actual) > 25
    assert set(actual.index) <= set(first_ids)


def test_imputed_employment_propagates_to_ratio_features(spark, awkward):
    df = applicants.load_applicants(spark, awkward)
    before, after = (
        by_key(applicants.build_applicant_features(df, impute).wide())
        for impute in (False, True)
    )
    imputed_days = by_key(
        applicants.employment_regression_imputation(spark, awkward)
    ).days_employed
    np.testing.assert_allclose(after.days_employed, imputed_days)
    np.testing.assert_allclose(after.car_to_employed, after.own_car_age / imputed_days)
    unchanged_cols = [name for name in before if "employed" not in name]
    pd.testing.assert_frame_equal(after[unchanged_cols], before[unchanged_cols])


def test_debug_extract_counts_orphan_rows(spark, awkward, tmp_path):
    actual = ingest.credit_debug_extract(
        spark, awkward, str(tmp_path), row_limit=90
    ).collect()
    sources = {name: read_pandas_df(awkward, name) for name in ingest.CREDIT_TABLES}
    extracts = {
        name: pdf.sort_values(list(pdf)).head(90) for name, pdf in sources.items()
    }
    for name, n_rows, n_extracted, last_id, n_orphans in actual:
        parent, join_key = ingest.PARENT_TABLES.get(name, (name, KEY))
        assert (n_rows, n_extracted, last_id) == (
            len(sources[name]),
            90,
            extracts[name].iloc[:, 0].max(),
        )
        assert (
            n_orphans
            == (~extracts[name][join_key].isin(extracts[parent][join_key])).sum()
        )
        assert list(
            pd.read_parquet(tmp_path / "credit_debug_extract" / f"{name}.parquet")
        ) == list(sources[name])


def test_scoring_from_rule_table_matches_base_rate_and_exceeds_min_auc(spark, large):
    rules = (
        validation.credit_boosted_tree_table(spark, large, rounds=3)
        .toPandas()
        .sort_values(["tree", "node"])
    )
    train = read_pandas_df(large, "applications").dropna(subset="target").fillna(0)
    margins = pd.Series(
        np.log(train.target.mean() / (1 - train.target.mean())), train.index
    )
    np.testing.assert_allclose(rules.base, margins.iloc[0])
    for _, tree in rules.groupby("tree"):
        rows_by_node = {1: train}
        for node in tree.itertuples():
            rows = rows_by_node.pop(node.node)
            assert node.n_rows == len(rows) >= 60
            if node.feature is None:
                margins[rows.index] += node.value
            else:
                left_mask = rows[node.feature] <= node.threshold
                rows_by_node |= {
                    2 * node.node: rows[left_mask],
                    2 * node.node + 1: rows[~left_mask],
                }
        assert (tree.value.count(), rows_by_node) == (32, {})
    assert (1 / (1 + np.exp(-margins))).mean() == pytest.approx(
        train.target.mean(), abs=0.02
    )
    assert pairwise_auc(train.target, margins) > MIN_AUC


@pytest.mark.parametrize(
    "kind",
    ["name_education_type", "if(target IS NULL, 'unseen', string(sk_id_curr % 331))"],
)
def test_reloaded_scorecard_matches_fitted_model(spark, awkward, tmp_path, kind):
    source_df = spark.read.parquet(f"{awkward}/applications.parquet")
    source_df.withColumn("name_education_type", F.expr(kind)).write.parquet(
        f"{tmp_path}/applications.parquet"
    )
    actual = by_key(validation.saved_model_rescoring(spark, tmp_path))
    pdf = by_key(read_pandas_df(tmp_path, "applications"))
    has_label = pdf.target.notna()
    education = pd.get_dummies(pdf.name_education_type)[
        pdf.name_education_type[has_label].dropna().unique()
    ]
    inputs = (
        pdf[EXTERNAL_SCORES]
        .fillna(pdf[EXTERNAL_SCORES][has_label].mean())
        .join(education)
    )
    np.testing.assert_allclose(
        actual.score,
        fit_predict_logistic(inputs[has_label], pdf.target[has_label], inputs),
        atol=1e-6,
    )
    np.testing.assert_array_equal(actual.score, actual.reloaded_score)


def test_fold_assignment_is_balanced_shuffled_and_independent_of_partitioning(
    spark, small, request
):
    folds = by_key(validation.fold_assignment(spark, small))
    groups = [
        folds.fold,
        folds.stratified_fold,
        *(stratum for _, stratum in folds.groupby("target").stratified_fold),
    ]
    assert all(np.ptp(group.value_counts()[range(10)]) <= 1 for group in groups)
    assert (folds.fold.diff() == 0).mean() == pytest.approx(0.1, abs=0.05)
    assert not by_key(validation.fold_assignment(spark, small, seed=7)).fold.equals(
        folds.fold
    )
    request.getfixturevalue("cluster_sized")
    pd.testing.assert_frame_equal(
        by_key(validation.fold_assignment(spark, small)), folds
    )


def test_top_ranked_feature_is_an_external_score(spark, large, tmp_path):
    report = validation.feature_importance_report(
        spark, large, str(tmp_path), trees=40
    ).toPandas()
    assert report.feature[0] in EXTERNAL_SCORES
    assert report.importance.sum() == pytest.approx(1)
    assert (report.importance > 0).equals(report.n_folds_used > 0)
    assert list(
        pd.read_csv(tmp_path / "feature_importance_report" / "importance.csv").feature
    ) == list(report.feature)


def test_feature_selection_keeps_auc_above_minimum(spark, large, tmp_path):
    all_features, positive_importance, top_half = validation.feature_selection_refit(
        spark, large, str(tmp_path)
    ).collect()
    assert top_half.n_features == all_features.n_features // 2
    assert positive_importance.n_features < all_features.n_features
    for row in (all_features, positive_importance, top_half):
        assert row.features == all_features.features[: row.n_features]
        assert "ext_source_2" in row.features
        assert row.auc > MIN_AUC
    submission = read_csv_output(
        tmp_path / "feature_selection_refit" / "top_half_submission"
    )
    assert len(submission) == read_pandas_df(large, "applications").target.isna().sum()


def test_approximate_medians_are_valid_group_medians(spark, awkward, any_size):
    actual = by_key(applicants.approximate_income_medians(spark, awkward))
    incomes = by_key(read_pandas_df(awkward, "applications")).amt_income_total.where(
        lambda income: income <= 1e8
    )
    assert (actual.n_incomes[actual.organization_type.isna()] == 0).all()
    assert actual.median_income.isna().equals(actual.n_incomes == 0)
    for _, group in actual.groupby("organization_type"):
        values = incomes[group.index]
        assert (group.n_incomes == values.count()).all()
        assert (
            max(
                (values < group.median_income).sum(),
                (values > group.median_income).sum(),
            )
            <= values.count() / 2
        )
