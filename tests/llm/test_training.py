from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from valuesieve.llm.training import SampleLimit, stratified_sample, count_by_label


def test_single_class_sampling_returns_same_rows_without_join(spark, capsys):
    def sample(examples_df):
        return stratified_sample(
            examples_df, count_by_label(examples_df), SampleLimit(rows=40)
        )

    single_class_df = spark.range(500).select(
        F.hex("id").alias("text"), lit(1).alias("label")
    )
    two_class_df = single_class_df.union(single_class_df.withColumn("label", lit(0)))
    actual = sorted(sample(single_class_df).collect())
    assert len(actual) == 40 and actual == sorted(
        sample(two_class_df).filter("label = 1").collect()
    )
    sample(single_class_df).explain()
    assert "Join" not in capsys.readouterr().out
