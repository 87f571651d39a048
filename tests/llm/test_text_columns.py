"""Lower-casing changes A-Z and nothing else."""

from pyspark.sql import functions as F

from stockyard.llm.text_columns import ascii_lower


def test_every_character(spark):
    texts = spark.range(0x110000).filter("id < 55296 or id > 57343").select("id", F.decode(
        F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("text"))
    other = texts.filter(~ascii_lower(F.col("text")).eqNullSafe(F.col("text")))
    assert sorted(r.text for r in other.collect()) == [chr(c) for c in range(65, 91)]
    assert texts.filter("id = 42944").select(ascii_lower(F.concat(F.lit("AbC"), "text"))).first()[0] == "abcꟀ"
