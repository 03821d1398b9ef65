import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskmill.operators.preprocessing import (
    ConstantColumnFinder,
    MedianImputer,
    ModeImputer,
    OneHotEncoder,
    Preprocessor,
    Rescale,
    Scaler,
    SignedLog,
)
from riskmill.operators.stages import ModelNotFoundError, Stage
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.rows import NAN, create_df

SCHEMA = "x double, constant double, empty double, word string, code int, blank string"


@pytest.fixture(scope="module")
def fitted_on(spark):
    rows = zip(
        [1.0, 2.0, 4.0, 20.0, NAN], ["b", "a", "b", "a", None], [10, 9, 10, 9, None]
    )
    return create_df(
        spark, SCHEMA, [(x, 0.1, None, word, code, None) for x, word, code in rows]
    )


@pytest.fixture(scope="module")
def other(spark):
    return create_df(spark, SCHEMA, [(None,) * 6, (39.0, 2.1, 5.0, "z", 9, "new")])


def test_drops_constant_and_all_null_columns_if_present(fitted_on, other):
    model = ConstantColumnFinder(keep=["blank"]).fit(fitted_on)
    assert model.columns == ["constant", "empty"]
    assert model.transform(other.drop("empty")).columns == [
        "x",
        "word",
        "code",
        "blank",
    ]


def test_median_imputer_interpolates_and_drops_all_null_columns(fitted_on, other):
    imputer = MedianImputer(["x", "code", "empty"], drop_empty=True).fit(fitted_on)
    assert imputer.values == {"x": 3, "code": 9.5}
    assert_rows_equal(
        imputer.transform(other.select("x", "code", "empty")), [(3, 9.5), (39, 9)]
    )


def test_mode_imputer_breaks_ties_by_smallest_value_in_native_type_order(fitted_on):
    assert ModeImputer(["word", "code", "blank"]).fit(fitted_on).values == {
        "word": "a",
        "code": 9,
    }


@pytest.mark.parametrize(
    "scaling, scaled",
    [("standard", 32.25 / 59.6875**0.5), ("minmax", 2), ("robust", 36 / 6.25)],
)
def test_scaler_does_not_clip_and_uses_unit_scale_for_constant_columns(
    fitted_on, other, scaling, scaled
):
    columns = ["x", "constant", "empty"]
    scaler = Scaler(columns, scaling).fit(fitted_on)
    assert_rows_equal(
        scaler.transform(other.select(columns)), [(None, None, None), (scaled, 2, None)]
    )


def test_preprocessor_rejects_unknown_scaling_method():
    with pytest.raises(ValueError, match="scaling must be one of"):
        Preprocessor(["x"], [], "standardised")


def test_one_hot_encoder_sorts_categories_and_handles_unseen_values(fitted_on, other):
    encoder = OneHotEncoder({"word": "words", "code": "codes", "blank": "blanks"}).fit(
        fitted_on
    )
    assert encoder.entry_names("codes") == ["code=9", "code=10"]
    encoded_df = encoder.transform(other).select("words", "codes", "blanks")
    assert_rows_equal(encoded_df, [([0, 0], [0, 0], []), ([0, 0], [1, 0], [])])


def test_one_hot_encoder_raises_when_max_categories_exceeded(fitted_on):
    with pytest.raises(ValueError, match="too many to encode"):
        OneHotEncoder({"word": "words"}, max_categories=1).fit(fitted_on)


def test_saved_preprocessor_overwrites_existing_stage_and_round_trips(
    fitted_on, other, tmp_path
):
    path = str(tmp_path / "stage")
    SignedLog(["x"]).save(path)
    with pytest.raises(FileExistsError):
        SignedLog(["x"]).save(path)
    Preprocessor(["x"], ["word", "code"], "minmax", keep=["blank"]).fit_and_save(
        fitted_on, path
    )
    assert_rows_equal(
        Stage.load(path).transform(other),
        [(None, 2 / 19, [1, 0, 1, 0]), ("new", 2, [0, 0, 1, 0])],
    )
    with pytest.raises(TypeError, match="not a Rescale"):
        Rescale.load(path)
    with pytest.raises(ModelNotFoundError):
        Stage.load(str(tmp_path / "absent"))


def test_stages_round_trip_in_mllib_pipeline(fitted_on, other, tmp_path):
    pipeline_model = Pipeline(stages=[SignedLog(["x"]), Scaler(["x"])]).fit(fitted_on)
    pipeline_model.save(str(tmp_path / "model"))
    reloaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_tables_equal(
        reloaded_model.transform(other), pipeline_model.transform(other)
    )


@pytest.mark.parametrize(
    "scaling, scale", [("standard", (2.0, 1.0)), ("minmax", (1.0, 2.0))]
)
def test_scaler_computes_correct_statistics_for_wide_tables(spark, scaling, scale):
    columns = [f"x{i}" for i in range(20)]
    rows = [(*[x] * len(columns), 0.1, None) for x in (1.0, 3.0, NAN, None)]
    df = create_df(
        spark, dict.fromkeys([*columns, "constant", "empty"], "double"), rows
    )
    scaler = Scaler(df.columns, scaling).fit(df)
    actual = {
        name: (centre, scaler.spreads[name]) for name, centre in scaler.centres.items()
    }
    assert actual == dict.fromkeys(columns, scale) | {"constant": (0.1, 1.0)}
