"""Score texts for toxicity with a weighted finite-state pattern grammar.

Words are read as symbols: insult, threat, target, negation, report or other.
Small transducers rewrite them in turn: an insult that is aimed at someone,
denied, or reported from someone else becomes a symbol of its own.  They are
composed into one machine that runs over every clause holding an insult or a
threat.  Which words insult, and how telling each rewritten symbol is, is
learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginledger.llm.storage import materialise
from loginledger.llm.text_batches import map_texts

TARGETS = "you your yours he she they them him her du ihr euch sie tu vous ils elles tú usted ustedes ellos ellas".split()
NEGATIONS = "not never no none isn't aren't wasn't don't nicht kein keine nie jamais aucun nunca ningún".split()
REPORTS = ("said says wrote called calls quoted reported according sagte schrieb nannte laut "
           "dit écrit selon appelé dijo escribió llamó según").split()
THREATS = ("kill hurt destroy murder stab shoot strangle töten umbringen verletzen "
           "tuer blesser frapper matar herir golpear").split()
SYMBOLS = (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS))
#: How likely each matched symbol marks a toxic text before any label is seen.
PRIOR = {"aimed": 0.95, "insult": 0.9, "threat": 0.7, "quoted": 0.5, "denied": 0.5}
#: Weight of the prior, in documents.
PRIOR_DOCUMENTS = 1.0
#: Words and word beginnings of these lengths are tried as insults.
PREFIX_LENGTHS = (4, 5, 6, 7, 8)
#: At most so many labelled documents are learned from, and so many terms considered.
MAX_TRAINING_DOCUMENTS = 12_000
MAX_TERMS = 4_000
MIN_DOCUMENTS = 4
MIN_PRECISION = 0.9
CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Transducer:
    """Reads symbols and writes one symbol for each; missing moves return to state 0 and copy the symbol."""

    moves: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.moves.get((state, symbol), (max(0, state - 1), symbol))


class Composed:
    """Transducers in a row as one machine; its moves are worked out once from the product of their states."""

    def __init__(self, machines: tuple[Transducer, ...], symbols: tuple[str, ...]):
        self.moves: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]] = {}
        self.start = (0,) * len(machines)
        open_states, seen = [self.start], {self.start}
        while open_states:
            states = open_states.pop()
            for symbol in symbols:
                written, after = symbol, []
                for machine, state in zip(machines, states):
                    state, written = machine.step(state, written)
                    after.append(state)
                self.moves[states, symbol] = tuple(after), written
                if tuple(after) not in seen:
                    seen.add(tuple(after))
                    open_states.append(tuple(after))

    def rewrite(self, symbols: Iterable[str]) -> list[str]:
        state, out = self.start, []
        for symbol in symbols:
            state, written = self.moves[state, symbol]
            out.append(written)
        return out


def within(reach: int, trigger: str, changes: dict[str, str]) -> Transducer:
    """Rewrites the symbols in ``changes`` that come up to ``reach`` words after ``trigger``."""
    moves = {(state, trigger): (reach, trigger) for state in range(reach + 1)}
    moves |= {(state, old): (state - 1, new) for state in range(1, reach + 1) for old, new in changes.items()}
    return Transducer(moves)


#: Nearby denial is read first, then reported speech, then whom it is aimed at.
GRAMMAR = Composed((within(3, "negation", {"insult": "denied", "threat": "denied"}),
                    within(8, "report", {"insult": "quoted", "threat": "quoted"}),
                    within(4, "target", {"insult": "aimed"})),
                   ("insult", "other", *(name for name, _ in SYMBOLS)))


@dataclass
class ToxicityModel:
    """Insulting terms (a word, or its beginning where the term ends in ``*``) and what matches are worth."""

    terms: dict[str, float]
    symbols: dict[str, float]
    unmatched: float

    def __post_init__(self):
        self.fixed = {word: name for name, words in SYMBOLS for word in words}
        self.stems = tuple(t[:-1] for t in self.terms if t.endswith("*"))
        wanted = [re.escape(t[:-1]) if t.endswith("*") else re.escape(t) + r"(?![^\W\d_])" for t in [*self.terms, *THREATS]]
        self.any_match = re.compile(r"(?<![^\W\d_])(?:" + "|".join(sorted(wanted)) + ")") if wanted else None

    def term_weight(self, word: str) -> float | None:
        if word in self.terms:
            return self.terms[word]
        if self.stems and word.startswith(self.stems):
            return max(w for t, w in self.terms.items() if t[-1] == "*" and word.startswith(t[:-1]))
        return None

    def matches(self, text: str) -> list[tuple[str, float]]:
        """(rewritten symbol, weight of the term) for every insult and threat, clause by clause."""
        lowered, found, done = text.lower(), [], -1
        for hit in self.any_match.finditer(lowered):
            if hit.start() < done:
                continue
            start = max((lowered.rfind(mark, 0, hit.start()) for mark in ".!?;:\n"), default=-1) + 1
            end = CLAUSE_END.search(lowered, hit.end())
            done = end.start() if end else len(lowered)
            words = WORD.findall(lowered, start, done)
            weights = [self.term_weight(w) for w in words]
            read = ["insult" if x is not None else self.fixed.get(w, "other") for w, x in zip(words, weights)]
            found += [(symbol, 1.0 if weight is None else weight)
                      for symbol, weight in zip(GRAMMAR.rewrite(read), weights) if symbol in PRIOR]
        return found

    def score(self, text: str) -> float:
        """How likely a text is toxic: one minus the chance that every match is harmless."""
        harmless = 1 - self.unmatched
        for symbol, weight in self.matches(text):
            harmless *= 1 - weight * self.symbols[symbol]
        return min(1.0, max(0.0, 1 - harmless))


def select_terms(support: dict[str, tuple[int, int]], toxic_texts: list[set[str]]) -> dict[str, float]:
    """Terms that explain the toxic texts, most telling first, until what is left explains too few.

    Once a term is chosen, its texts count no longer, so words that merely come
    along in copies of a toxic text are not taken for insults.
    """
    chosen, texts = {}, list(toxic_texts)
    counts = Counter(t for terms in texts for t in terms)
    while counts:
        # Of terms in the same texts the longest is the most cautious choice, a whole word above all.
        best = max(counts, key=lambda t: (counts[t], not t.endswith("*"), len(t), t))
        if counts[best] < MIN_DOCUMENTS:
            break
        toxic, clean = support[best]
        chosen[best] = (toxic + 0.5) / (toxic + clean + 1)
        left = []
        for terms in texts:
            if best in terms:
                counts.subtract(terms)
            else:
                left.append(terms)
        texts, counts = left, +counts
    return chosen


def word_terms(words: str) -> str:
    """SQL for the distinct terms of an array of words: the words and their beginnings."""
    beginnings = ", ".join(f"if(length(w) > {n}, concat(left(w, {n}), '*'), null)" for n in PREFIX_LENGTHS)
    return f"array_distinct(array_compact(flatten(transform({words}, w -> array(w, {beginnings})))))"


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from the labelled rows of ``labels`` (``id_col``, ``label_col``), at most ``max_documents`` of them.

    Rows are chosen by a hash of their id.  NULL labels and ids are left out;
    an id labelled twice counts as toxic if one of its labels does.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_documents))
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("text"))
    sample = materialise(texts.join(F.broadcast(chosen), "id").where("text is not null").distinct(), "labelled")
    words = sample.withColumn("words", F.expr(r"array_distinct(regexp_extract_all(text, '\\p{L}+', 0))"))
    terms = words.select("id", "toxic", F.expr(word_terms("words")).alias("terms"))
    counted = (terms.select("toxic", F.explode("terms").alias("term")).groupBy("term")
               .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
               .where((F.col("toxic") >= MIN_DOCUMENTS)
                      & (F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("clean")))))
    support = {r["term"]: (r["toxic"], r["clean"])
               for r in counted.orderBy(F.desc("toxic"), "term").limit(MAX_TERMS).collect()}
    wanted = F.array(*[F.lit(t) for t in support]) if support else F.array().cast("array<string>")
    toxic = terms.where("toxic = 1").select(F.array_intersect("terms", wanted).alias("terms")).collect()
    model = ToxicityModel(select_terms(support, [set(r["terms"]) for r in toxic]), dict(PRIOR), 0.0)

    def matched(batch: list[str | None]):
        return None, ([",".join(sorted({s for s, _ in model.matches(t)})) for t in batch],)

    seen = {(r["toxic"], r["symbols"]): r["count"] for r in
            map_texts(sample, "text", ["toxic"], {"symbols": "string"}, matched).groupBy("toxic", "symbols").count().collect()}
    for symbol, prior in PRIOR.items():
        by_label = [sum(n for (label, s), n in seen.items() if label == y and symbol in s.split(",")) for y in (0, 1)]
        model.symbols[symbol] = (by_label[1] + prior * PRIOR_DOCUMENTS) / (sum(by_label) + PRIOR_DOCUMENTS)
    clean, missed = seen.get((0, ""), 0), seen.get((1, ""), 0)
    model.unmatched = min(0.4, (missed + 0.1) / (clean + missed + 1))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) for every whole text.

    NULL and empty texts get the score of a text without any match.
    """
    return map_texts(docs, text_col, [id_col], {"score": "double"},
                     lambda texts: (None, ([model.score(t or "") for t in texts],)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores at least ``threshold``; columns stay as they are."""
    score = "score"
    while score in docs.columns:
        score += "_"
    scored = map_texts(docs, text_col, docs.columns, {score: "double"},
                       lambda texts: (None, ([model.score(t or "") for t in texts],)))
    return scored.where(F.col(score) < threshold).select(docs.columns)
