"""The preparation estimator inside an MLlib pipeline, saved and loaded."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tabspark.operators.preparer import FeaturePreparer, FeaturePreparerModel


def _rows(spark):
    # Made-up customers: one numeric and one categorical column, some missing values.
    data = [(float(i % 17) if i % 9 else None, ["a", "b", None, "c"][i % 4], 1 if i % 3 == 0 else 0) for i in range(120)]
    return spark.createDataFrame(data, "x double, c string, label int")


def test_pipeline_fits_saves_and_loads(spark, tmp_path):
    df = _rows(spark)
    pipe = Pipeline(stages=[FeaturePreparer(numericCols=["x"], categoricalCols=["c"]), LogisticRegression(maxIter=20)])
    model = pipe.fit(df)
    path = str(tmp_path / "pipe")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = model.transform(df).select("probability").collect()
    b = again.transform(df).select("probability").collect()
    assert a == b


def test_model_round_trip_keeps_features(spark, tmp_path):
    df = _rows(spark)
    fitted = FeaturePreparer(numericCols=["x"], categoricalCols=["c"]).fit(df)
    fitted.save(str(tmp_path / "prep"))
    loaded = FeaturePreparerModel.load(str(tmp_path / "prep"))
    to_arr = __import__("pyspark.ml.functions", fromlist=["vector_to_array"]).vector_to_array
    a = fitted.transform(df).select(to_arr("features").alias("f")).collect()
    b = loaded.transform(df).select(to_arr("features").alias("f")).collect()
    assert a == b and len(a[0]["f"]) == 1 + 3
    assert loaded.state.modes == {"c": fitted.state.modes["c"]}
    assert df.where(F.col("x").isNull()).count() > 0
