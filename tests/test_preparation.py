import pytest

from leadrank.models.catalogue import ALL_FEATURES, RECIPE
from leadrank.models.datasets import Dataset
from leadrank.operators import joins
from leadrank.operators.cleaning import clean
from leadrank.operators.preparation import Preparation, Recipe, one_hot
from leadrank.plans import features
from leadrank.sources import scratch
from leadrank.sources.scratch import create_literal_table
from leadrank.sources.tables import read_table
from tests.comparing import assert_tables_equal
from tests.tables import make_customer, write_table

SCHEMA = "price bigint, fixed bigint, size bigint, colour string, shop bigint, response bigint"
SHOP_RECIPE = Recipe(("price",), ("fixed", "size"), ("colour",), ("shop",))


def test_transform_uses_fitted_parameters_after_save_and_load(spark, out_dir):
    train = [
        (1, 5, 10, "red", 1, 1),
        (3, 5, 20, "red", 1, 0),
        (None, 5, None, None, None, 1),
    ]
    Preparation.fit(create_literal_table(spark, train, SCHEMA), SHOP_RECIPE).save(
        out_dir
    )
    new = [
        (4, 5, 40, "red", 1, None),
        (None, 7, 0, "blue", 2, None),
        (2, 5, 10, None, None, None),
    ]
    prepared = Preparation.load(spark, out_dir).transform(
        create_literal_table(spark, new, SCHEMA)
    )
    assert set(map(tuple, prepared.drop("response").collect())) == {
        (2.0, 0.0, 3.0, 0.5, 2 / 3),
        (None, 2.0, -1.0, None, None),
        (0.0, 0.0, 0.0, None, None),
    }


def test_one_hot_adds_column_for_unobserved_category(spark):
    df = create_literal_table(spark, [("a",), (None,)], "kind string")
    encoded_df = one_hot(df, "kind", ["a", "b"]).select("kind_a", "kind_b")
    assert list(map(tuple, encoded_df.collect())) == [(1, 0), (0, 0)]


@pytest.mark.parametrize("bound", ["SMALL_TABLE_ROWS", "SMALL_TABLE_BYTES"])
def test_lookups_too_large_to_broadcast_give_the_same_features(
    spark, odd_dir, monkeypatch, bound
):
    survey = clean(read_table(spark, odd_dir, "survey"))
    prospects = clean(read_table(spark, odd_dir, "prospects"))
    expected = Preparation.fit(survey, RECIPE).transform(prospects).toArrow()
    monkeypatch.setattr(scratch, bound, 3)
    monkeypatch.setattr(joins, "COMMON_KEYS", 2)
    preparation = Preparation.fit(survey, RECIPE)
    assert not preparation.small_lookups
    assert_tables_equal(preparation.transform(prospects).toArrow(), expected)


def test_holdout_rows_do_not_leak_into_fitted_parameters(spark, odd_dir):
    dataset = Dataset.read(spark, odd_dir, ALL_FEATURES)
    modified_df = dataset.rows.selectExpr(
        "* EXCEPT (age, response)",
        "if(is_holdout, 999, age) AS age",
        "if(is_holdout, 1 - response, response) AS response",
    )
    refitted_params = Dataset(modified_df, ALL_FEATURES).preparation.parameters
    assert_tables_equal(
        refitted_params.toArrow(), dataset.preparation.parameters.toArrow()
    )


def test_prepare_prospects_uses_saved_parameters_until_refit(spark, tmp_path, out_dir):
    def get_prepared_age() -> float:
        return features.prepare_prospects(spark, str(tmp_path), out_dir).first().age

    write_table(tmp_path, "prospects", [make_customer(99, age=50)])
    write_table(
        tmp_path, "survey", [make_customer(row_id, age=30) for row_id in range(5)]
    )
    assert get_prepared_age() == 20
    write_table(
        tmp_path, "survey", [make_customer(row_id, age=45) for row_id in range(5)]
    )
    assert get_prepared_age() == 20
    features.fit_preparation(spark, str(tmp_path), out_dir)
    assert get_prepared_age() == 5
