import datetime as dt

from pyspark.sql import functions as F

from marketpulse.functions.hashing import visitor_hash


def test_visitor_hash_value(spark):
    assert spark.range(1).select(visitor_hash(F.lit(543462)).alias("h")).first().h == 14362682
