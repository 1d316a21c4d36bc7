"""Severity grades on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from grantscape.llm.toxicity import drop_toxic, fit_severity, fit_severity_from_flags, score_severity

MILD, SEVERE = ["rude", "nasty"], ["vile", "hateful"]


def documents(n, seed):
    """Made-up texts: grade 0 is filler, 1 has a mild word, 2 a severe one too."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        grade = rng.choice([0, 0, 0, 1, 2])
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 50, 2000 if i % 50 == 0 else 80]))]
        words += [rng.choice(MILD)] * (grade > 0) + [rng.choice(SEVERE)] * (grade > 1)
        rng.shuffle(words)
        out.append((seed * 10_000 + i, " ".join(words), grade))
    return out


def test_held_out_grades(spark):
    schema = "doc_id long, text string, grade int"
    train = spark.createDataFrame(documents(600, 1), schema)
    model = fit_severity(train.drop("grade"), train.drop("text"), "grade")
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    held = spark.createDataFrame(documents(400, 2), schema)
    rows = score_severity(held, model).join(held, "doc_id").collect()
    right = sum(round(r.severity) == r.grade for r in rows)
    assert right / len(rows) > 0.95
    assert sum(r.toxic == (r.grade > 0) for r in rows) / len(rows) > 0.98


def test_flags_give_three_grades(spark):
    train = spark.createDataFrame(documents(600, 1), "doc_id long, text string, grade int")
    model = fit_severity_from_flags(train, train.select("doc_id", (F.col("grade") > 0).cast("int").alias("toxic")), "toxic")
    assert len(model.thresholds) == 2
    rows = {r.doc_id: r for r in score_severity(spark.createDataFrame([(1, "W1 W2"), (2, "so RUDE"), (3, "rude and vile")], "doc_id long, text string"), model).collect()}
    assert not rows[1].toxic and rows[2].toxic and rows[3].severity > rows[2].severity > rows[1].severity


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (2, "", None), (None, "rude vile", 1.0)], "doc_id long, text string, severity double")
    train = spark.createDataFrame(documents(300, 1), "doc_id long, text string, grade int")
    model = fit_severity(train, train.select("doc_id", "grade").union(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, grade int")), "grade")
    assert sorted((str(r.doc_id), r.toxic) for r in score_severity(docs, model).collect()) == [("1", False), ("1", False), ("2", False), ("None", True)]
    assert drop_toxic(docs, model).columns == docs.columns and drop_toxic(docs, model).count() == 3
    nothing = fit_severity(docs, train.select("doc_id", "grade").limit(0), "grade")
    assert drop_toxic(docs, nothing).count() == 4
    assert score_severity(docs.limit(0), model).collect() == []
