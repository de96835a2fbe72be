"""How texts reach the functions that compute columns from them."""

from pyspark.sql import functions as F

from tradebook.llm.texts import with_text_columns


def test_long_texts_come_few_at_a_time(spark):
    docs = spark.range(0, 100, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    together = lambda: lambda texts: [(sum(map(len, texts)),) for _ in texts]
    found = [r.n for r in with_text_columns(docs, together, {"n": "long"}).select("n").collect()]
    assert len(found) == 100 and 100_000 <= max(found) <= 2 << 20
