"""Quality rules for documents: a decision list learned from labelled statistics.

Sequential covering learns one rule after another.  A rule is a conjunction of
thresholds; it grows on one part of the labelled documents until it covers poor
ones only, loses the conditions that don't help on the other part, and then
takes what it covers out of the sample.  The list becomes one Spark CASE
expression over the statistics, whose first rule that holds rejects a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import texts
from shopstream.llm.words import ngrams, word_hashes

#: Labelled documents that rules are learned from at most.
TRAINING_DOCUMENTS = 20_000
#: Share of the documents covered in the pruning part that must be poor, for a rule to stay.
PRECISION = 0.95
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_upper", "n_bars", "n_digits"]
_SPACES, _SYMBOLS, _MARKS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", b"!?"
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_REPEAT = 8


def _repeated(text: bytes) -> int:
    """Words in runs of 8 words that occur twice or more, the first occurrence included."""
    runs = ngrams(word_hashes(text), _REPEAT)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(runs) + _REPEAT, np.int64)
    change[:-_REPEAT] += twice
    change[_REPEAT:] -= twice
    return int((np.cumsum(change) > 0).sum())


def _statistics_of(text: bytes) -> tuple[int, ...]:
    count = lambda chars: len(text) - len(text.translate(None, chars))
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    return (
        len(text.split()),
        len(text.decode()) - count(_SPACES),
        count(_SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated(text),
        count(_MARKS),
        count(_UPPER),
        count(b"|"),
        count(_DIGITS),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([_statistics_of(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(_COUNTS))
        yield pa.record_batch({"doc_id": batch.column("doc_id")} | {c: rows[:, i] for i, c in enumerate(_COUNTS)})


def statistics(documents: DataFrame) -> DataFrame:
    """doc_id and counts over each whole text; null and empty texts count 0 everywhere.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in runs of 8 that occur twice or more), n_marks (``!`` and ``?``),
    n_upper (A to Z), n_bars (``|``) and n_digits.
    """
    return texts(documents).mapInArrow(_measure, ", ".join(f"{c} long" for c in ["doc_id", *_COUNTS]))


#: What conditions look at, over the counts.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "bars_per_word": "n_bars / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule])


def _grow(table: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the condition of most information gain until only poor documents are covered."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < 4 and (inside & ~poor).any():
        p, n = (inside & poor).sum(), inside.sum()
        best = (0.0, None)
        for feature, values in table.items():
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    held = inside & condition.holds(table)
                    p1, n1 = (held & poor).sum(), held.sum()
                    if p1:
                        best = max(best, (p1 * (np.log2(p1 / n1) - np.log2(p / n)), condition), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """The beginning of the rule with the best balance of poor and good documents."""

    def worth(part: Rule) -> float:
        held = _covered(part, table)
        return ((held & poor).sum() - (held & ~poor).sum()) / max(held.sum(), 1)

    return max((rule[: i + 1] for i in range(len(rule))), key=worth) if rule else rule


def learn(table: dict[str, np.ndarray], poor: np.ndarray) -> list[Rule]:
    """The ordered rules that reject poor documents; none without poor documents."""
    rules: list[Rule] = []
    pruning = np.arange(len(poor)) % 3 == 0
    left = np.ones(len(poor), bool)
    part = lambda rows: {f: v[rows] for f, v in table.items()}
    while (left & ~pruning & poor).any():
        grown = _grow(part(left & ~pruning), poor[left & ~pruning])
        rule = _prune(grown, part(left & pruning), poor[left & pruning])
        held = _covered(rule, table) & left if rule else np.zeros(len(poor), bool)
        tested = held & pruning
        if (held & poor).sum() < 5 or (tested & poor).sum() < PRECISION * tested.sum() or not tested.any():
            break
        rules.append(rule)
        left &= ~held
    return rules


def fit(documents: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality: 0 is poor) on the ``TRAINING_DOCUMENTS`` ids of lowest hash.

    Of repeated ids the highest label counts; null ids and labels don't.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(labels["doc_id"].cast("long").alias("doc_id"))
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    sample = texts(documents).join(F.broadcast(chosen), "doc_id")
    measured = statistics(sample).join(F.broadcast(chosen), "doc_id")
    columns = [F.expr(e).alias(f) for f, e in FEATURES.items()]
    rows = measured.select("doc_id", "quality", *columns).orderBy("doc_id").toPandas()
    return learn({f: rows[f].to_numpy(float) for f in FEATURES}, rows["quality"].to_numpy() == 0)


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, or null: one CASE expression over the statistics."""
    chain = F
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        chain = chain.when(holds, F.lit(" and ".join(map(str, rule))))
    return chain.otherwise(None) if rules else F.lit(None).cast("string")


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its statistics, base_failed, rejected_by and kept.

    base_failed: fewer than 20 words, or over 30 % of them in repeated runs.
    rejected_by is the first learned rule that holds.  A document is kept if
    neither speaks against it.
    """
    base = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    judged = statistics(documents).withColumns({"base_failed": base, "rejected_by": first_rule(fit(documents, labels))})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
