"""Quality rules learned as a decision list, in Spark SQL functions alone.

Counts over each whole text become a few ratios.  From labelled texts, sequential
covering learns conditions that mark poor ones: a rule grows by the threshold that gains
most, is pruned on texts it was not grown on, and what it covers is set aside before the
next.  The result is an ordered list of readable conditions, one ``CASE WHEN``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

#: Labelled rows the rules are learned from, the first in order of their ids' hashes.
SAMPLE_ROWS = 20_000
#: A rule must be right for this share of the texts it covers, on the part it was not grown on.
PRECISION = 0.95

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["n_words", "word_length", "symbols", "capitals", "exclamations", "digits", "distinct_words", "dup_lines", "repeat_words"]


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the counts and the ratios of every row's whole text; a null text counts as empty.

    ``n_repeat_words`` counts the words in three-word windows that a text holds twice or
    more; ``n_dup_lines`` the lines with a word that equal an earlier one.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = F.char_length("text")
    count = lambda characters: (size - _without(F.col("text"), characters)).cast("long")
    lines = F.filter(F.split("text", "\n", -1), lambda x: _without(x, _SPACE) > 0)
    rows = rows.select(
        "doc_id", F.filter(F.split("text", r"[ \t-\r]+", -1), lambda x: x != "").alias("words"), lines.alias("lines"), _without(F.col("text"), _SPACE).cast("long").alias("word_chars"),
        count(_SYMBOLS).alias("n_symbols"), count(_CAPITALS).alias("capitals"), count("!").alias("exclamations"), count("0123456789").alias("digits"))

    # A window's hash stands for its words.  Every step works on a column of its own, so
    # that no array is computed anew for each of its elements.
    n = F.greatest(F.size("words") - 2, F.lit(0))
    windows = F.transform(F.arrays_zip(*(F.slice("words", i, n).alias(f"w{i}") for i in (1, 2, 3))), lambda x: F.xxhash64(x))
    rows = rows.withColumn("windows", windows).withColumn("n_distinct", F.size(F.array_distinct("words"))).withColumn("n_words", F.size("words").cast("long"))
    places = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("places", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), places))
    beside = F.arrays_zip(F.col("places").alias("at"), F.concat(F.array(F.lit(None).cast("struct<h: bigint, i: int>")), "places").alias("before"), F.slice("places", 2, F.greatest(F.size("places"), F.lit(0))).alias("after"))
    same = lambda x: F.coalesce(x["at"]["h"] == x["before"]["h"], F.lit(False)) | F.coalesce(x["at"]["h"] == x["after"]["h"], F.lit(False))
    rows = rows.withColumn("repeated", F.array_sort(F.transform(F.filter(beside, same), lambda x: x["at"]["i"])))
    gaps = F.zip_with(F.slice("repeated", 2, F.greatest(F.size("repeated"), F.lit(0))), F.col("repeated"), lambda b, a: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    covered = F.coalesce(F.aggregate(gaps, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(0))
    rows = rows.select("*", covered.cast("long").alias("n_repeat_words"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))

    ratio = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return rows.select(
        "doc_id", *COUNTS, ratio("word_chars", "n_words").alias("word_length"), ratio("n_symbols", "n_words").alias("symbols"), ratio("capitals", "word_chars").alias("capitals"),
        ratio("exclamations", "n_words").alias("exclamations"), ratio("digits", "word_chars").alias("digits"), ratio("n_distinct", "n_words").alias("distinct_words"),
        ratio("n_dup_lines", "n_lines").alias("dup_lines"), ratio("n_repeat_words", "n_words").alias("repeat_words"))


@dataclass
class Rule:
    """Thresholds that must all hold for a text to be poor: feature, whether above, value."""

    terms: list[tuple[str, bool, float]] = field(default_factory=list)

    def covers(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(columns.values()))), bool)
        for name, above, value in self.terms:
            out &= columns[name] > value if above else columns[name] <= value
        return out

    def condition(self) -> Column:
        out = F.lit(True)
        for name, above, value in self.terms:
            out = out & (F.col(name) > F.lit(value) if above else F.col(name) <= F.lit(value))
        return out


def _precision(rule: Rule, columns: dict[str, np.ndarray], poor: np.ndarray) -> float:
    """Share of covered texts that are poor, with half a good one added against chance."""
    covered = rule.covers(columns)
    return poor[covered].sum() / (covered.sum() + 0.5)


def _grow(columns: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the threshold with the greatest information gain until only poor texts are covered."""
    rule = Rule()
    while True:
        covered = rule.covers(columns)
        p, n = poor[covered].sum(), (~poor[covered]).sum()
        if not p or not n:
            break
        best, gain = None, 1e-9
        for name, values in columns.items():
            inside = values[covered]
            for value in np.unique(np.quantile(inside, np.linspace(0, 1, 65)[:-1])).tolist():
                for above in (True, False):
                    hit = inside > value if above else inside <= value
                    a = poor[covered][hit].sum()
                    new = a * (np.log2(a / hit.sum()) - np.log2(p / (p + n))) if a else 0
                    if new > gain:
                        best, gain = (name, above, value), new
        if best is None:
            break
        rule.terms.append(best)
    return rule


def learn_rules(columns: dict[str, np.ndarray], poor: np.ndarray) -> list[Rule]:
    """Rules in the order found; empty if no rule is precise enough on unseen rows."""
    rules, growing = [], np.arange(len(poor)) % 3 > 0
    while poor[growing].any():
        pick = lambda rows: {k: v[rows] for k, v in columns.items()}
        rule = _grow(pick(growing), poor[growing])
        test, test_poor = pick(~growing), poor[~growing]
        while len(rule.terms) > 1 and _precision(Rule(rule.terms[:-1]), test, test_poor) >= _precision(rule, test, test_poor):
            rule.terms.pop()
        if not rule.terms or _precision(rule, test, test_poor) < PRECISION:
            break
        rules.append(rule)
        left = ~rule.covers(columns)
        columns, poor, growing = pick(left), poor[left], growing[left]
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame, quality: str = "quality", label_id: str = "doc_id", rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from at most ``rows`` labelled texts; ``quality`` is 0 for poor ones.  Labels without id or value are left out."""
    sample = (labels.where(F.col(label_id).isNotNull() & F.col(quality).isNotNull()).groupBy(F.col(label_id).alias("doc_id")).agg((F.min(quality) == 0).alias("poor"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` small rows: where ids repeat in the table, one text counts.
    found = statistics.join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(F.max(F.struct("poor", *FEATURES)).alias("r")).select("r.*").collect()
    table = np.array([[float(x) for x in r] for r in found]).reshape(len(found), len(FEATURES) + 1)
    order = np.lexsort(table.T)
    return learn_rules(dict(zip(FEATURES, table[order, 1:].T)), table[order, 0] > 0)


def verdict(rules: list[Rule]) -> Column:
    """True for a text that no rule calls poor."""
    out = None
    for rule in rules:
        out = F.when(rule.condition(), False) if out is None else out.when(rule.condition(), False)
    return F.lit(True) if out is None else out.otherwise(True)
