"""Check reports against hand-computed results on small tables. All customer data is synthetic."""

import pytest

from leadrank.plans import call_lists, evaluation, exploration, features
from leadrank.sources.publishing import get_current_version
from tests.tables import NAN, make_customer, write_table

ATTRIBUTES = ("gender", "age", "region_code", "vehicle_damage", "response")
SURVEY = {
    1: ("Female", 50, 1.0, "Yes", 1),
    2: ("Male", 60, 1.0, "Yes", 0),
    3: ("Male", 40, 1.0, "Yes", 1),
    4: ("Male", 70, 1.0, "Yes", 1),
    5: ("Female", 20, 2.0, "No", 0),
    6: ("Male", 22, 2.0, "No", 0),
    7: ("Male", 30, 2.0, "Yes", 1),
    8: ("Female", 24, 2.0, "No", 0),
    9: ("Male", 30, 2.0, "No", None),
}
SCORES = {
    "a": [
        *enumerate([0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.1], 1),
        (1, 0.9),
        (77, 1.0),
    ],
    "b": list(enumerate([0.9, 0.1, 0.1, 0.1, 0.8, 0.1, 0.1, NAN], 1)),
    "perfect": [(customer_id, row[-1]) for customer_id, row in SURVEY.items()],
}
# Each case is (job, filter condition, expected rows).
HAND_COMPUTED_CASES = [
    (
        exploration.hypothesis_board,
        "hypothesis = 1",
        [(1, 1, "age", 3, 2, 200 / 3, True), (1, 2, "age", 5, 2, 40, True)],
    ),
    (
        exploration.key_insights,
        "attribute = 'age'",
        [("age", "over_45", 1, 2, 66.67), ("age", "up_to_45", 3, 2, 40)],
    ),
    (
        exploration.interest_by_threshold,
        "threshold = 30",
        [("age", 30, 4, 1, 25, 4, 3, 75)],
    ),
    (
        exploration.box_by_response,
        "attribute = 'age'",
        [
            ("age", 0, 4, 21.5, 23, 33, 20, 24, 1),
            ("age", 1, 4, 37.5, 45, 55, 30, 70, 0),
        ],
    ),
    (
        exploration.categorical_profile,
        "attribute = 'gender'",
        [("gender", 9, 2, "Male", 6, 2 / 3)],
    ),
    (
        exploration.category_combos,
        "gender = 'Female'",
        [
            ("Female", "1-2 Year", "No", 2, 22, 2),
            ("Female", "1-2 Year", "Yes", 1, 11, 4),
        ],
    ),
    (
        exploration.response_shares,
        "attribute = 'vehicle_damage' AND response = 0",
        [("vehicle_damage", "0", 0, 3, 38), ("vehicle_damage", "1", 0, 1, 12)],
    ),
    (
        exploration.interest_crosstabs,
        "attribute = 'vehicle_damage'",
        [("vehicle_damage", "0", 3, 0, 0), ("vehicle_damage", "1", 1, 4, 0.8)],
    ),
    (evaluation.legacy_scorecard, "model = 'a'", [("a", 8, 8, 0.7188, 0.5, 1, 0.667)]),
    (
        evaluation.fold_scorecard,
        "model = 'perfect' AND metric = 'f1'",
        [("perfect", "f1", 4, 1, 0)],
    ),
    (
        evaluation.region_scorecards,
        "model = 'a'",
        [("a", 1, 4, 3, 1, 1, 1, 1 / 3, 0.5), ("a", 2, 4, 1, 1, 0, 0, 0, 1 / 3)],
    ),
    (
        evaluation.decile_table,
        "model = 'a' AND decile IN (5, 6)",
        [("a", 5, 1, 1, 0.7, 0.7, 0.75, 1, 0.5, 1.5)],
    ),
    (
        evaluation.segment_recall,
        "model = 'a' AND attribute = 'gender'",
        [
            ("a", "gender", "Female", 3, 1, 1, 1, 1),
            ("a", "gender", "Male", 5, 1, 3, 0, 0),
        ],
    ),
    (
        evaluation.model_overlap,
        "model_a = 'a'",
        [("a", "b", 7, 2, 1, 1, 1, 1), ("a", "perfect", 8, 2, 1, 1, 2, 1)],
    ),
    (
        evaluation.score_coverage,
        "model != 'perfect'",
        [("a", 11, 1, 1, 1, 0, 8, 0), ("b", 8, 0, 0, 0, 1, 7, 0)],
    ),
    (call_lists.call_waves, "true", [(11, 5, 1), (12, 9, 1), (13, 5, 2)]),
    (
        call_lists.region_call_lists,
        "true",
        [(11, 1, 5, 2), (12, 1, 9, 1), (18, 3, None, 1)],
    ),
    (
        call_lists.call_list_profile,
        "attribute = 'gender'",
        [("gender", "Female", 2, 2, 1, 4), ("gender", "Male", 6, 0, 0, 0)],
    ),
    (features.unseen_categories, "true", [("region_code", "3", 1, 1 / 8)]),
    (features.preparation_drift, "feature = 'vintage'", [("vintage", 8, -0.5, 0.5, 1)]),
    (features.prepare_prospects_refitted, "id = 18", [(18, 1, 0, 0, None, 1, 1, 1)]),
]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by_hand")
    survey = [
        make_customer(customer_id, **dict(zip(ATTRIBUTES, row)))
        for customer_id, row in SURVEY.items()
    ]
    prospects = [
        make_customer(
            customer_id,
            gender="Female" if customer_id <= 12 else "Male",
            region_code=1.0 if customer_id < 18 else 3.0,
            vintage=100 if customer_id <= 14 else 102,
        )
        for customer_id in range(11, 19)
    ]
    survey_scores = [
        {"id": i, "model": model, "score": score}
        for model in SCORES
        for i, score in SCORES[model]
    ]
    prospect_scores = [
        {"id": i, "score": score} for i, score in enumerate([5, 9, 5, 5], 11)
    ]
    tables = {"survey": survey, "prospects": prospects, "survey_scores": survey_scores}
    for name, rows in (tables | {"prospect_scores": prospect_scores}).items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize(
    "job, picked, rows",
    HAND_COMPUTED_CASES,
    ids=[case[0].__name__ for case in HAND_COMPUTED_CASES],
)
def test_job_output_matches_hand_computed_rows(spark, small_dir, job, picked, rows):
    actual = sorted(map(tuple, job(spark, small_dir).filter(picked).collect()))
    assert actual == [pytest.approx(row) for row in rows]


def test_out_of_fold_features_are_fitted_on_other_folds(spark, small_dir):
    rows = features.out_of_fold_features(spark, small_dir).collect()
    assert len(rows) == 6
    for row in rows:
        _, age, region, *_ = SURVEY[row.id]
        train_rows = [SURVEY[other.id] for other in rows if other.fold != row.fold]
        _, ages, regions, _, labels = zip(*train_rows)
        region_labels = [
            label
            for label, train_region in zip(labels, regions)
            if train_region == region
        ]
        assert row.age == pytest.approx((age - min(ages)) / (max(ages) - min(ages)))
        assert row.region_code == (
            pytest.approx(sum(region_labels) / len(region_labels))
            if region_labels
            else None
        )


@pytest.mark.parametrize(
    "job, lists",
    [
        (call_lists.call_waves, {"wave=1": {11, 12}, "wave=2": {13}}),
        (
            call_lists.region_call_lists,
            {"region_code=1": {11, 12}, "region_code=3": {18}},
        ),
    ],
    ids=["waves", "regions"],
)
def test_each_call_list_is_written_to_its_own_partition(
    spark, small_dir, out_dir, job, lists
):
    job(spark, small_dir, out_dir)
    version_dir = get_current_version(spark, f"{out_dir}/{job.__name__}")
    for partition, ids in lists.items():
        assert {
            row.id for row in spark.read.parquet(f"{version_dir}/{partition}").collect()
        } == ids
