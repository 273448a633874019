"""Small relational, summary and feature operators on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from huddle.operators.cleaning import knn_impute
from huddle.functions import vector_as_array
from huddle.operators import relational as rel
from huddle.operators.features import assemble_features, fit_pca, standardize
from huddle.operators.sampling import train_test_split


@pytest.fixture(scope="module")
def df(spark):
    # Made-up rows: an id, a club with a NULL, a number as text with a marker.
    rows = [(1, "AAA", "4.5"), (2, "AAA", "NA"), (3, None, "7"), (4, "BBB", "-1")]
    return spark.createDataFrame(rows, "id int, club string, num string")


def test_projection_and_filters(df):
    assert rel.exclude_value(df, "club", "AAA").count() == 1  # the NULL club goes too
    assert rel.union_all([df, df, df]).count() == 12


def test_casts_and_encoding(df):
    cast = rel.cast_columns(df, {"num": "double"}).orderBy("id").collect()
    assert [r["num"] for r in cast] == [4.5, None, 7.0, -1.0]
    enc = rel.encode_column(df, "club", "AAA").orderBy("id").collect()
    assert [r["club"] for r in enc] == [0, 0, 1, 1]


def test_native_split_is_complete(spark):
    rows = spark.range(200).persist()
    train, test = train_test_split(rows)
    assert train.count() + test.count() == 200
    assert train.join(test, "id").count() == 0
    rows.unpersist()


def test_vector_pipeline_pieces(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0), (2.0, 4.1, 1), (3.0, 6.2, 0), (4.0, 7.9, 1)], "a double, b double, Class int")
    vec = assemble_features(df, ["a", "b"])
    scaled = standardize(vec).transform(vec)
    col = scaled.select(vector_as_array("scaled_features")[0].alias("z")).agg(F.avg("z"), F.stddev("z")).first()
    assert col[0] == pytest.approx(0.0, abs=1e-9) and col[1] == pytest.approx(1.0)
    pca = fit_pca(vec, k=1)
    assert pca.explainedVariance.toArray()[0] > 0.99
    with pytest.raises(ValueError):
        assemble_features(df, ["a", "Class"])


def test_knn_fills_rows_without_a_grid_value(spark):
    """A row whose grid column is NULL is compared with all donors of its block."""
    rows = [(1, i, float(i), float(10 * i)) for i in range(1, 9)] + [(1, 20, None, None), (1, 21, 8.0, None)]
    df = spark.createDataFrame(rows, "g int, id int, x double, v double")
    got = {r["id"]: r["v"] for r in knn_impute(df, "g", "id", ["x"], ["v"], k=2).collect()}
    assert got[20] == 15.0 and got[21] == 75.0
