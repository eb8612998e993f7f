from pyspark.sql import functions as F

from courtside.llm.compression_quality import fit_quality, keep_good, score_quality
from courtside.llm.queries import quality_scores
from courtside.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    held = scored.where("held_out and quality is not null").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")
    )
    right = {r.quality: r.right for r in held.collect()}
    assert right[1] >= 0.98 and right[0] >= 0.85


def test_odd_texts_get_a_score_and_columns_stay(spark):
    docs = documents(spark, list(enumerate(ODD_TEXTS)))
    good = [(100 + i, f"a plain sentence about the {i}th day of the year, {i}.", 1) for i in range(60)]
    bad = [(200 + i, f"BUY!! {i} $$$ NOW!! " * 5, 0) for i in range(60)]
    for labelled in (good + bad + [(1, None, 1), (2, "x", None)], good, []):
        model = fit_quality(spark.createDataFrame(labelled, "doc_id long, text string, quality int"))
        found = score_quality(docs, model).collect()
        assert len(found) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in found)
        assert keep_good(docs, model, 0.0).columns == docs.columns
    assert keep_good(documents(spark, []), model).count() == 0
