"""Property tests: results do not depend on partitioning or on the other documents."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from grantscape.operators import rake
from grantscape.operators.tokens import tokenize
from tests.test_text import _python_rake

# Made-up vocabulary for generated texts: words, stop words and punctuation.
WORDS = ["solar", "cell", "grid", "wind", "storage", "the", "and", "of", ".", ",", "(", ")", "!", "x2", "ünït"]
STOPS = {"the", "and", "of"}

texts = st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=25).map(" ".join), min_size=1, max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts, st.integers(min_value=1, max_value=5))
def test_rake_ignores_partitioning_and_neighbours(spark, docs, parts):
    rows = [(str(i), t) for i, t in enumerate(docs)]
    df = spark.createDataFrame(rows, "id string, text string").repartition(parts)
    stops = spark.createDataFrame([(w,) for w in STOPS], "term string")
    got = {r.id: r.rake_keywords for r in rake.rake_keywords(tokenize(df), stops).collect()}
    for i, t in rows:
        want = _python_rake(t, STOPS)
        assert got.get(i, []) == want
