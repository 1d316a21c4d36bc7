"""Text extractors on small hand-built documents, and RAKE against a plain-Python version."""

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from grantscape.operators import lexicon as lex, rake, vectors, yake
from grantscape.operators.tokens import project_documents, tokenize
from grantscape.plans import inputs
from grantscape.plans.annotate import rake_table, text_inputs
from tests.conftest import data_root


def _docs(spark, texts):
    return spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")


def _stops(spark, words):
    return spark.createDataFrame([(w,) for w in words], "term string")


def test_rake_scores_and_order(spark):
    docs = _docs(spark, ["Solar cells for cheap solar energy storage, and solar cells.",
                         "Deep learning (DL), works"])
    top = rake.rake_top(tokenize(docs), _stops(spark, ["for", "and"]), 10).orderBy("id", "rank").collect()
    first = [(r.keyword, r.score) for r in top if r.id == "0"]
    assert [k for k, _ in first] == ["cheap solar energy storage", "solar cells", "solar cells"]
    assert first[0][1] == pytest.approx(44 / 3) and first[1][1] == pytest.approx(14 / 3)
    second = [(r.keyword, r.score) for r in top if r.id == "1"]
    assert second == [("dl ), works", pytest.approx(9.0)), ("deep learning", pytest.approx(4.0))]


def test_rake_sentence_end_and_empty_text(spark):
    docs = _docs(spark, ["alpha beta. gamma", "", "and for"])
    kw = {r.id: r.rake_keywords for r in rake.rake_keywords(tokenize(docs), _stops(spark, ["and", "for"])).collect()}
    assert sorted(kw["0"]) == ["alpha beta", "gamma"]
    assert "1" not in kw and "2" not in kw


def _python_rake(text, stops):
    # Plain-Python restatement: tokens, sentences, phrases, deg/freq, ordering.
    toks = [m.group(0).lower() for m in re.finditer(r"(?:[^\W]|_)+|[^\w\s]+", text)]
    phrases, cur = [], []
    for t in toks:
        word = bool(re.match(r"\w", t))
        brk = t in stops or (not word and len(t) == 1)
        ender = not word and any(c in t for c in ".!?")
        if brk:
            if cur:
                phrases.append(cur)
            cur = []
        else:
            cur.append(t)
            if ender:
                phrases.append(cur)
                cur = []
    if cur:
        phrases.append(cur)
    freq, deg = defaultdict(int), defaultdict(int)
    for p in phrases:
        for w in p:
            freq[w] += 1
            deg[w] += len(p)
    scored = []
    for p in phrases:
        s = 0.0
        for w in p:
            s += deg[w] / freq[w]
        scored.append((s, " ".join(p)))
    scored.sort(reverse=True)
    return [p for _, p in scored]


def test_rake_matches_python_on_landed_projects(spark):
    base = os.path.join(data_root(), "sf0.01")
    ti = text_inputs(spark, base)
    got = {r.project_id: r.rake_keywords for r in rake_table(ti).collect()}
    stops = {r.term for r in ti.stops.collect()}
    docs = {r.id: r.text for r in project_documents(inputs.projects(spark, base)).collect()}
    assert set(got) == set(docs)
    for pid, text in docs.items():
        want = _python_rake(text, stops) if text else []
        assert got[pid] == want, pid


def test_vector_keyphrases_ranking(spark):
    docs = _docs(spark, ["solar and wind solar"])
    vt = spark.createDataFrame([("solar", [1.0, 0.0]), ("wind", [0.0, 1.0])], "term string, vector array<float>")
    toks = tokenize(docs)
    terms = vectors.kept_terms(toks, _stops(spark, ["and"]))
    pooled = vectors.pooled_vectors(terms, vt, dim=2)
    assert [round(x, 6) for x in pooled.first().vector] == [2.0, 1.0]
    kw = vectors.vector_keyphrases(terms, vt, pooled, k=5, dim=2).first().keybert_keywords
    assert kw == ["solar wind solar", "solar wind", "wind solar", "solar", "wind"]


def test_content_words_and_pruning(spark):
    lexicon = spark.createDataFrame([
        ("new", "new", "ADJ", False), ("cells", "cell", "NOUN", False), ("grow", "grow", "VERB", False),
        ("london", "london", "PROPN", False), ("the", "the", "DET", True), ("in", "in", "ADP", True),
    ], "term string, lemma string, pos_tag string, is_stop boolean")
    docs = _docs(spark, ["The new cells grow in London."])
    lemmas = lex.content_lemmas(tokenize(docs), lexicon)
    assert lex.join_in_order(lemmas).first().content == "new cell london"
    ents = spark.createDataFrame([("0", "London", "GPE"), ("0", "London", "GPE"), ("0", "New", "ORG")],
                                 "project_id string, entity string, entity_type string")
    pruned = lex.prune_entity_words(lemmas, lex.entity_words(ents))
    assert lex.join_in_order(pruned).first().content == "new cell"


def test_yake_keeps_at_most_twenty_and_drops_near_duplicates(spark):
    words = " ".join(f"w{c}{d}alpha" for c in "abcdefgh" for d in "xyz")
    docs = _docs(spark, [words + ". aaaaaaaaaaaa. aaaaaaaaaaab. aaaaaaaaaabb.", None])
    kw = yake.yake_keywords(tokenize(docs.filter(F.col("text").isNotNull())), _stops(spark, ["the"])).collect()
    assert len(kw) == 1 and 0 < len(kw[0].yake_keywords) <= 20
    for p in kw[0].yake_keywords:
        assert 1 <= len(p.split(" ")) <= 3


def _plain_yake(text, stop_words, top=20):
    """The scoring worked out term by term, from the description in the module."""
    import math
    import re
    import statistics
    from collections import Counter, defaultdict

    term = lambda w: w.lower()[:-1] if len(w) > 3 and w.lower().endswith("s") else w.lower()
    is_stop = lambda w: w.lower() in stop_words or len(term(w)) < 3
    words, sentence, start = [], 0, True
    for pos, token in enumerate(re.findall(r"\w+|[^\w\s]+", text)):
        if re.match(r"\w", token):
            words.append((pos, token, sentence, start))
            start = False
        elif re.search("[.!?]", token):
            sentence, start = sentence + 1, True
    tf, upper, capital, sentences, stop = Counter(), Counter(), Counter(), defaultdict(set), {}
    left, right, pairs = defaultdict(list), defaultdict(list), Counter()
    for i, (pos, token, s, first) in enumerate(words):
        t = term(token)
        tf[t] += 1
        upper[t] += len(token) > 1 and token.isalpha() and token.isupper()
        capital[t] += token[0].isupper() and not first
        sentences[t].add(s)
        stop[t] = stop.get(t, False) or is_stop(token)
        if i + 1 < len(words) and words[i + 1][0] == pos + 1:
            other = term(words[i + 1][1])
            right[t].append(other)
            left[other].append(t)
            pairs[t, other] += 1
    used = [n for t, n in tf.items() if not stop[t]]
    n_sentences = max(s for _, _, s, _ in words) + 1
    score = {}
    for t, n in tf.items():
        variety = sum(len(set(x[t])) / len(x[t]) if x[t] else 0 for x in (left, right))
        rel = 1 + variety * n / max(used)
        case = max(upper[t], capital[t]) / (1 + math.log(n))
        place = math.log(math.log(3 + statistics.median(sentences[t])))
        freq = n / (statistics.mean(used) + statistics.pstdev(used))
        score[t] = rel * place / (case + freq / rel + len(sentences[t]) / n_sentences / rel)
    found = {}
    for i in range(len(words)):
        for n in (1, 2, 3):
            part = words[i:i + n]
            if len(part) < n or part[-1][0] != part[0][0] + n - 1 or any(re.search(r"\d", w[1]) for w in part) or is_stop(part[0][1]) or is_stop(part[-1][1]):
                continue
            found.setdefault(" ".join(w[1].lower() for w in part), []).append([w[1] for w in part])
    ranked = []
    for place, (key, uses) in enumerate(found.items()):
        terms = [term(w) for w in uses[0]]
        product, total = 1, 0
        for t, w in zip(terms, uses[0]):
            if not is_stop(w):
                product, total = product * score[t], total + score[t]
        if len(terms) == 3 and is_stop(uses[0][1]):
            p = pairs[terms[0], terms[1]] / tf[terms[0]] * pairs[terms[1], terms[2]] / tf[terms[2]]
            product, total = product * (2 - p), total - (1 - p)
        ranked.append((product / (len(uses) * (1 + total)), place, key, " ".join(uses[0])))
    return {surface: s for s, _, _, surface in ranked}


def test_yake_ranks_by_the_described_scores(spark):
    text = ("Solar cells of silicon convert light. The cost of silicon fell, and cells of glass follow. Researchers at NASA test Solar panels of glass in orbit. "
            "Panels of silicon age. Light of stars and light of lamps differ. Cells of glass and panels of glass break")
    stop_words = {"the", "of", "and", "at", "in"}
    scores = _plain_yake(text, stop_words)
    got = yake.yake_keywords(tokenize(_docs(spark, [text])), _stops(spark, sorted(stop_words)), top=200, dedup_threshold=1.0).first().yake_keywords
    assert sorted(got) == sorted(scores)
    assert [round(scores[x], 9) for x in got] == sorted(round(x, 9) for x in scores.values())


def test_yake_drops_what_resembles_a_kept_phrase(spark):
    docs = _docs(spark, ["aaaaaaaaaaaa. aaaaaaaaaaab. aaaaaaaaaabb."])
    got = yake.yake_keywords(tokenize(docs), _stops(spark, ["the"])).first().yake_keywords
    assert got == ["aaaaaaaaaaaa", "aaaaaaaaaabb"]


def _row_shuffles(df):
    """Exchanges in the plan that move rows by a key."""
    return df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[-1].count("Exchange hashpartitioning")


def test_yake_moves_a_document_once(spark):
    docs = _docs(spark, ["Solar cells and wind farms. Solar cells store the light of day."])
    assert _row_shuffles(yake.yake_keywords(tokenize(docs), F.broadcast(_stops(spark, ["the", "of", "and"])))) == 1


def test_vector_keyphrases_move_a_document_once(spark):
    tokens = tokenize(_docs(spark, ["Solar cells and wind farms store the light of day."]))
    terms = vectors.kept_terms(tokens, F.broadcast(_stops(spark, ["the", "of", "and"])))
    known = F.broadcast(spark.createDataFrame([("solar", [1.0, 0.0]), ("wind", [0.5, 1.0])], "term string, vector array<float>"))
    # once for the document's vector, once for its phrases
    assert _row_shuffles(vectors.vector_keyphrases(terms, known, vectors.pooled_vectors(terms, known, dim=2), dim=2)) <= 2


def test_dot_product_adds_up_from_the_first_value_and_counts_gaps_as_zeros(spark):
    rows = [([0.1, 0.2, 0.3], [0.3, 0.2, 0.1]), ([1.0, None, 2.0], [4.0, 5.0, None]), (None, [1.0, 1.0, 1.0]), (None, None)]
    got = spark.createDataFrame(rows, "a array<double>, b array<double>").select(vectors.dot("a", "b")).collect()
    assert [r[0] for r in got] == [0.1 * 0.3 + 0.2 * 0.2 + 0.3 * 0.1, 4.0, 0.0, 0.0]


def test_vector_keyphrases_run_in_methods_that_the_jvm_compiles(spark, capsys):
    size = 64
    terms = spark.createDataFrame([("a", 0, "soil"), ("a", 1, "sand")], "id string, pos int, lower string")
    known = F.broadcast(spark.createDataFrame([("soil", [1.0] * size), ("sand", [0.5] * size)], "term string, vector array<float>"))
    whole = spark.createDataFrame([("a", [1.5] * size)], "id string, vector array<double>")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        vectors.vector_keyphrases(terms, known, whole, dim=size).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; longer methods are interpreted
