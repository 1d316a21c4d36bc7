"""What annotation jobs keep of a text between their steps, on a text made up for the test."""

from pyspark.sql import functions as F

from grantscape.operators import model_phrases, vectors
from grantscape.operators.tokens import project_documents
from grantscape.plans import annotate
from grantscape.plans.annotate import text_inputs


def test_a_text_is_kept_as_one_row(spark, monkeypatch):
    from grantscape import storage

    kept, keep = [], storage.checkpointed
    monkeypatch.setattr(storage, "checkpointed", lambda df: kept.append(df) or keep(df))
    projects = spark.createDataFrame([("a", "Soil", "Water, and soil."), ("b", "No text", None)], "project_id string, title string, abstract_text string")
    tokens = text_inputs(spark, "", projects).tokens
    assert [df.count() for df in kept] == [1] and project_documents(projects).count() == 2
    assert [(r.id, r.pos, r.token, r.lower, r.is_word) for r in tokens.orderBy("pos").collect()] == [
        ("a", 0, "Soil", "soil", True), ("a", 1, "Water", "water", True), ("a", 2, ",", ",", False), ("a", 3, "and", "and", True), ("a", 4, "soil", "soil", True), ("a", 5, ".", ".", False)]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_text_has_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(annotate, "MAX_TOKENS", 10, raising=False)
    projects = spark.createDataFrame([(str(i), "Soil", "Water and soil.") for i in range(60)], "project_id string, title string, abstract_text string")
    tokens = text_inputs(spark, "", projects).tokens
    stops = spark.createDataFrame([("and",)], "term string")
    assert tokens.rdd.getNumPartitions() == vectors.kept_terms(tokens, stops.hint("broadcast"), dealt=True).rdd.getNumPartitions() == 30
    assert tokens.count() == 300


def test_term_vectors_are_not_sorted(spark):
    terms = spark.createDataFrame([("a", 0, "soil")], "id string, pos int, lower string")
    known = spark.createDataFrame([("soil", [1.0, 2.0])], "term string, vector array<double>")
    pooled = spark.createDataFrame([("a", [1.0, 2.0])], "id string, vector array<double>")
    found = vectors.vector_keyphrases(terms, known.hint("broadcast"), pooled.hint("merge"), dim=2)
    # Below the join of terms and documents, no term has its vector yet.
    lines = plan(found).splitlines()
    at = next(i for i, x in enumerate(lines) if "SortMergeJoin [id" in x)
    depth = lines[at].index("SortMergeJoin")
    below = [x for x in lines[at + 1:] if len(x) > depth and not x[:depth].strip(" :|")]
    assert below and not any("BroadcastHashJoin" in x for x in below)
    assert [tuple(r) for r in found.collect()] == [("a", ["soil"])]


def test_phrase_vectors_are_not_sorted(spark):
    docs = spark.createDataFrame([("a", "Soil")], "id string, text string")
    phrases = spark.createDataFrame([("a", "soil"), ("a", "sand")], "id string, phrase string")
    encoded = spark.createDataFrame([("Soil", [1.0, 0.0]), ("soil", [1.0, 0.1]), ("sand", [0.0, 1.0])], "text string, vector array<double>")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = model_phrases.closest_phrases(docs, phrases, encoded)
        assert "SortMergeJoin" not in plan(found)
        assert [tuple(r) for r in found.collect()] == [("a", ["soil", "sand"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_encoded_vectors_are_shuffled_once(spark):
    docs = spark.createDataFrame([("a", "Soil"), ("b", None), ("c", "sand")], "id string, text string")
    phrases = spark.createDataFrame([("a", "soil"), ("a", "sand"), ("c", "sand")], "id string, phrase string")
    encoded = spark.createDataFrame([("Soil", [1.0, 0.0]), ("soil", [1.0, 0.1]), ("sand", [0.0, 1.0])], "text string, vector array<double>")
    before = {x: spark.conf.get(x) for x in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = model_phrases.closest_phrases(docs, phrases, encoded)
        assert "ReusedExchange" in plan(found)
        assert sorted(tuple(r) for r in found.collect()) == [("a", ["soil", "sand"]), ("c", ["sand"])]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_vector_keyphrases_are_worked_out_once(spark, monkeypatch):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def phrases(i):
        worked_out.add(1)
        return [f"phrase {i}"]

    table = spark.range(0, 250, 1, 4).select(F.format_string("%03d", "id").alias("project_id"), phrases("id").alias("keybert_keywords"))
    monkeypatch.setattr(annotate, "text_inputs", lambda *_: None)
    monkeypatch.setattr(annotate, "vector_keyphrase_table", lambda _: table)
    found = {r.project_id: r.keybert_keywords for r in annotate.annotate_vector_keyphrases(spark, "").collect()}
    assert found == {f"{i:03}": [f"phrase {i}"] for i in range(250)}
    assert worked_out.value == 250
