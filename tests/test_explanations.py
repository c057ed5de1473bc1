import itertools
import math
import shutil

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_by_key, transactions
from tests.comparison import average_precision
from tests.odd_tables import FIRST_ID
from txrisk.errors import MissingInputError
from txrisk.explain import permutation
from txrisk.explain.permutation import permutation_importance, build_permuted_variants
from txrisk.explain.tree_shapley import compute_shapley_values
from txrisk.models.frozen import ModelTables
from txrisk.models.trees import LEAF, TreeEnsemble
from txrisk.operators.features import engineer_features
from txrisk.plans.explain import explain_model
from txrisk.queries import explanation
from txrisk.queries.inputs import frozen_model, load_split_features

FEATURE_COUNT = 5


def random_trees(rng, num_trees, depth, empty_leaves=False):
    """Build random trees whose paths can split on a feature repeatedly; the last feature is unused."""
    nodes = []

    def add_subtree(tree_index, node_no, cover, remaining_depth):
        is_leaf = remaining_depth == 0 or (node_no and rng.random() < 0.15)
        left, right = (-1, -1) if is_leaf else (2 * node_no + 1, 2 * node_no + 2)
        nodes.append(
            {
                "tree_no": 10 * tree_index,
                "node_no": node_no,
                "feature_no": -1 if is_leaf else int(rng.integers(FEATURE_COUNT - 1)),
                "split_value": float(rng.integers(-1, 2)),
                "left_no": left,
                "right_no": right,
                "leaf_value": rng.normal() if is_leaf else 0.0,
                "cover": cover,
            }
        )
        if not is_leaf:
            left_fraction = (
                0.0
                if empty_leaves and remaining_depth == 1
                else rng.uniform(0.01, 0.99)
            )
            add_subtree(tree_index, left, cover * left_fraction, remaining_depth - 1)
            add_subtree(
                tree_index, right, cover * (1 - left_fraction), remaining_depth - 1
            )

    for tree_index in range(num_trees):
        add_subtree(tree_index, 0, 1000.0 + tree_index, depth)
    return TreeEnsemble.from_nodes(pa.Table.from_pylist(nodes), range(FEATURE_COUNT))


def coalition_value(trees, row, coalition):
    def evaluate(node):
        if trees.feature[node] == LEAF:
            return trees.value[node]
        left, right = trees.left[node], trees.right[node]
        if trees.feature[node] in coalition:
            return evaluate(
                left if row[trees.feature[node]] < trees.split[node] else right
            )
        return (
            sum(evaluate(child) * trees.cover[child] for child in (left, right))
            / trees.cover[node]
        )

    return sum(map(evaluate, trees.roots))


def sum_leaf_values(trees, matrix):
    def evaluate(node):
        if trees.feature[node] == LEAF:
            return np.full(len(matrix), trees.value[node])
        goes_left = matrix[:, trees.feature[node]] < trees.split[node]
        return np.where(
            goes_left, evaluate(trees.left[node]), evaluate(trees.right[node])
        )

    return sum(map(evaluate, trees.roots))


def brute_force_shapley(trees, row, feature):
    other_features = set(range(FEATURE_COUNT)) - {feature}
    return sum(
        (
            coalition_value(trees, row, {*coalition, feature})
            - coalition_value(trees, row, coalition)
        )
        / (FEATURE_COUNT * math.comb(FEATURE_COUNT - 1, size))
        for size in range(FEATURE_COUNT)
        for coalition in itertools.combinations(other_features, size)
    )


@pytest.mark.parametrize("depth", [0, 1, 3, 8])
@pytest.mark.parametrize("batch_rows", [1, 400])
@pytest.mark.parametrize("empty_leaves", [False, True])
def test_tree_shapley_values_match_brute_force(depth, batch_rows, empty_leaves):
    rng = np.random.default_rng(depth)
    trees = random_trees(rng, 3, depth, empty_leaves)
    matrix = rng.integers(-2, 3, (batch_rows, FEATURE_COUNT)).astype(float)
    shap_values = compute_shapley_values(trees, matrix)
    for row, actual in zip(matrix[:4], shap_values, strict=False):
        expected = [
            brute_force_shapley(trees, row, feature) for feature in range(FEATURE_COUNT)
        ]
        assert actual == pytest.approx(expected, abs=1e-12)
    assert trees.expected_sum() == pytest.approx(coalition_value(trees, None, ()))
    assert trees.expected_sum() + shap_values.sum(axis=1) == pytest.approx(
        sum_leaf_values(trees, matrix)
    )
    assert not shap_values[:, -1].any()


def test_deep_trees_are_explained_without_sorting_rows(monkeypatch):
    depth, rng = 12, np.random.default_rng(0)
    # Right-skewed tree: node 2k splits on feature k, with a leaf on the left and the next split on the right.
    node_ids = np.arange(2 * depth + 1)
    is_split = (node_ids % 2 == 0) & (node_ids < 2 * depth)
    trees = TreeEnsemble(
        roots=node_ids[:1],
        feature=np.where(is_split, node_ids // 2, LEAF),
        split=np.full(len(node_ids), 0.02),
        left=np.where(is_split, node_ids + 1, LEAF),
        right=np.where(is_split, node_ids + 2, LEAF),
        value=np.where(is_split, 0.0, node_ids % 3),
        cover=0.5 ** ((node_ids + 1) // 2),
    )
    matrix = rng.random((4000, depth))
    sorted_sizes = []
    original_unique = np.unique

    def spy_unique(items, **kwargs):
        sorted_sizes.append(len(items))
        return original_unique(items, **kwargs)

    monkeypatch.setattr(np, "unique", spy_unique)
    shap_values = compute_shapley_values(trees, matrix)
    assert sum(sorted_sizes) < len(matrix) / 4
    assert trees.expected_sum() + shap_values.sum(axis=1) == pytest.approx(
        sum_leaf_values(trees, matrix)
    )
    unbatched_values = np.vstack(
        [compute_shapley_values(trees, row[None]) for row in matrix[:50]]
    )
    assert shap_values[:50] == pytest.approx(unbatched_values, abs=1e-12)


def test_each_variant_permutes_one_column_across_all_rows(spark):
    df = spark.range(300).selectExpr("id AS row_id", "id AS a", "string(id) AS b")
    variants = build_permuted_variants(df, ["a", "b"], repeats=2).toPandas().astype(int)
    groups = dict(list(variants.sort_values("row_id").groupby(["shuffled", "repeat"])))
    assert list(groups) == [(-1, 1), (0, 1), (0, 2), (1, 1), (1, 2)]
    for (permuted_index, _), group in groups.items():
        for index, name in enumerate("ab"):
            assert sorted(group[name]) == list(range(300))
            correlation = group[name].corr(group.row_id)
            assert (
                abs(correlation) < 0.2
                if index == permuted_index
                else correlation > 0.999999
            )
    assert list(groups[0, 1].a) != list(groups[0, 2].a)


def test_permutation_importance_matches_local_recomputation(spark, small_data):
    model = frozen_model(spark, small_data)
    test_df = load_split_features(spark, small_data, "test")
    used_groups = model.used_groups()
    variants_df = build_permuted_variants(test_df, used_groups, repeats=2).selectExpr(
        "shuffled", "repeat", "true_label", f"{model.encoding.array()} AS features"
    )
    ap_by_variant = {
        key: average_precision(
            group.true_label.to_numpy(),
            sum_leaf_values(model.trees, np.stack(group.features)),
        )
        for key, group in variants_df.toArrow()
        .to_pandas()
        .groupby(["shuffled", "repeat"])
    }
    actual = collect_by_key(
        permutation_importance(test_df.repartition(3), model, repeats=2), "feature"
    )
    assert sorted(row.importance_rank for row in actual.values()) == list(range(1, 21))
    for name, row in actual.items():
        permuted_aps = (
            [ap_by_variant[used_groups.index(name), i] for i in (1, 2)]
            if name in used_groups
            else []
        )
        ap_drops = [ap_by_variant[-1, 1] - ap for ap in permuted_aps] or [0.0]
        expected = (ap_by_variant[-1, 1], np.mean(ap_drops), np.std(ap_drops))
        assert row[1:4] == pytest.approx(expected, abs=1e-9)


def test_permutation_importance_ranks_only_scores_of_positives(
    spark, small_data, monkeypatch
):
    model = frozen_model(spark, small_data)
    test_df = load_split_features(spark, small_data, "test")
    distinct_score_counts = []
    original_rank = permutation.rank_costly_scores

    def spy_rank(scored, by):
        ranking = original_rank(scored, by)
        distinct_score_counts.append(ranking.steps.count())
        return ranking

    monkeypatch.setattr(permutation, "rank_costly_scores", spy_rank)
    binned_result = permutation_importance(test_df, model, repeats=1).collect()
    monkeypatch.setattr(permutation, "MAX_EDGES", 0)
    assert permutation_importance(test_df, model, repeats=1).collect() == binned_result
    assert distinct_score_counts[0] <= 21 * (
        test_df.where("true_label = 1").count() + 1
    )
    assert distinct_score_counts[1] > 20 * distinct_score_counts[0]


def test_case_explanation_includes_feature_values_and_returns_examples_for_unknown_id(
    spark, odd_data
):
    case_rows = explanation.case_explanation(spark, odd_data, FIRST_ID + 100).collect()
    assert [(row.row_id, row.is_example) for row in case_rows] == [
        (FIRST_ID + 100, False)
    ] * 5
    assert case_rows[0].risk_score < frozen_model(spark, odd_data).threshold
    assert [row.shap_contribution for row in case_rows] == sorted(
        row.shap_contribution for row in case_rows
    )
    features = engineer_features(transactions(spark, {})).first()
    assert all(
        features[row.feature_group] in (row.observed_number, row.observed_text)
        for row in case_rows
    )
    examples = explanation.case_explanation(spark, odd_data, -99).collect()
    assert [row.is_example for row in examples] == [True] * 15


def test_only_tree_models_require_tree_nodes_table(spark, tiny_data, tmp_path):
    for table in (
        "raw_transactions",
        "split_members",
        "frozen_models",
        "model_features",
    ):
        shutil.copy(f"{tiny_data}/{table}.parquet", tmp_path)
    assert not explanation.linear_shapley_values(spark, str(tmp_path)).isEmpty()
    with pytest.raises(MissingInputError, match="tree_nodes"):
        explanation.builtin_importance(spark, str(tmp_path))


def test_explain_model_supports_linear_models(spark, tiny_data, workspace):
    test_df = load_split_features(spark, tiny_data, "test")
    agreement_df = explain_model(
        ModelTables.read(spark, tiny_data), "linear_v1", test_df, workspace
    )
    totals = agreement_df.drop("permutation_importance_mean").groupBy().sum().first()
    assert list(totals) == pytest.approx([100, 100, 210, 210, 210], abs=0.01)
    assert workspace.read_report("top_features").count() == 36
    assert not workspace.read_report("local_explanations").isEmpty()
