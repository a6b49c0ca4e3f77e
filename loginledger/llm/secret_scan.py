"""Find credentials in texts by fixed rules and by learned formats.

The fixed rules find values assigned to a telling name, access key ids and
long hexadecimal strings.  What they find in all texts serves as labelled
credentials: a probabilistic automaton is inferred from them and another from
ordinary long words.  Every long run of credential characters in every text is
then scored by how much likelier the first makes it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginledger.llm.automata import Automaton
from loginledger.llm.text_batches import map_texts

KINDS = ("assign", "access", "hex", "format")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")
#: Runs of credential characters that are long enough to be scored.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
MIN_ASSIGNED = 8
#: About so many documents are searched for ordinary words.
SAMPLE_DOCUMENTS = 20_000
#: At most so many credentials, and as many ordinary words, are learned from.
MAX_EXAMPLES = 1_000
#: A candidate is a credential if its characters are likelier by this log ratio on average.
MIN_LOG_RATIO = 0.5
REDACTED = "[REDACTED]"

Span = tuple[int, int, str]


def rule_spans(text: str) -> list[Span]:
    """(start, end, kind) of what the fixed rules find, leftmost and non-overlapping within a kind."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGNED_NAMES):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    return spans


def symbol_class(character: str) -> str:
    """Digits and letters by class, other characters as they are."""
    if character.isdigit():
        return "0"
    if character.isalpha():
        first, rest = ("a", "g") if character.islower() else ("A", "G")
        return first if character.lower() <= "f" else rest
    return character


@dataclass
class FormatModel:
    """Automata of credentials and of ordinary words."""

    credentials: Automaton | None
    words: Automaton | None

    def log_ratio(self, candidate: str) -> float:
        if not self.credentials:
            return float("-inf")
        return (self.credentials.mean_log_likelihood(candidate, symbol_class)
                - self.words.mean_log_likelihood(candidate, symbol_class))


def find_secrets(text: str, model: FormatModel | None = None) -> list[Span]:
    """All spans of a text by start and kind; those of kind ``format`` touch no other."""
    spans, scored = rule_spans(text), []
    for run in CANDIDATE.finditer(text):
        hexes = [(run.start() + m.start(), run.start() + m.end(), "hex") for m in HEX_STRING.finditer(run[0])]
        spans += hexes
        if not hexes:
            scored.append(run)
    for run in scored if model else ():
        free = all(end <= run.start() or start >= run.end() for start, end, _ in spans)
        if free and model.log_ratio(run[0]) >= MIN_LOG_RATIO:
            spans.append((run.start(), run.end(), "format"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def infer_formats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sample_documents: int = SAMPLE_DOCUMENTS, max_examples: int = MAX_EXAMPLES) -> FormatModel:
    """Learn the automata from credentials of all rows and ordinary words of about ``sample_documents``.

    Both are chosen by hashes, at most ``max_examples`` of each.  Without any labelled credential the model finds nothing.
    """
    def examples(secret: bool):
        def find(texts: list[str | None]):
            found = set()
            for text in filter(None, texts):
                spans = find_secrets(text)
                if secret:
                    found |= {ASSIGNMENT.fullmatch(text[start:end])[2] if kind == "assign" else text[start:end]
                              for start, end, kind in spans}
                else:
                    found |= {m[0] for m in CANDIDATE.finditer(text)
                              if all(end <= m.start() or start >= m.end() for start, end, _ in spans)}
            return [0] * len(found), [sorted(found)]
        return find

    share = min(1.0, sample_documents / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = [[r["value"] for r in map_texts(rows, text_col, [], {"value": "string"}, examples(secret)).distinct()
               .orderBy(F.xxhash64("value"), "value").limit(max_examples).collect()] for rows, secret in ((docs, True), (sample, False))]
    if not chosen[0]:
        return FormatModel(None, None)
    secrets, ordinary = chosen
    credentials = Automaton("".join(map(symbol_class, v)) for v in secrets)
    # Credentials that no rule labels lie among the ordinary runs: those of digits and other characters that fit the formats
    # about as well.  Plain numbers are card or order numbers.
    fits = sorted(credentials.mean_log_likelihood(v, symbol_class) for v in secrets)[len(secrets) // 20] - MIN_LOG_RATIO
    ordinary = [v for v in ordinary if v.isdigit() or not any(map(str.isdigit, v))
                or credentials.mean_log_likelihood(v, symbol_class) < fits]
    return FormatModel(credentials, Automaton("".join(map(symbol_class, v)) for v in ordinary))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 model: FormatModel | None = None) -> DataFrame:
    """Credentials in every whole text.

    Returns ``id_col``; ``n_assign``, ``n_access`` and ``n_hex``; ``base_spans``
    with what the fixed rules find and ``spans`` with all credentials.  A span is
    written ``kind:start:end`` in characters, end exclusive; spans are joined by
    commas in order of start.  A NULL or empty text has none.
    """
    model = model or infer_formats(docs, id_col, text_col)

    def scan(texts: list[str | None]):
        rows = []
        for text in texts:
            spans = find_secrets(text or "", model)
            written = [f"{kind}:{start}:{end}" for start, end, kind in spans]
            kinds = [s[2] for s in spans]
            rows.append((*(kinds.count(k) for k in KINDS[:3]),
                         ",".join(w for w, k in zip(written, kinds) if k != "format"), ",".join(written)))
        return None, list(zip(*rows))

    return map_texts(docs, text_col, [id_col], {"n_assign": "long", "n_access": "long", "n_hex": "long",
                                                "base_spans": "string", "spans": "string"}, scan)


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every credential in ``text_col`` replaced by ``[REDACTED]``.

    Rows, their other columns and NULL texts stay as they are.
    """
    model = infer_formats(docs, id_col, text_col)
    others = [c for c in docs.columns if c != text_col]

    def redact(texts: list[str | None]):
        out = []
        for text in texts:
            kept, at = [], 0
            for start, end, _ in find_secrets(text or "", model):
                if end > at:
                    kept += [text[at:max(at, start)], REDACTED] if start >= at else []
                    at = end
            out.append("".join([*kept, text[at:]]) if text else text)
        return None, (out,)

    return map_texts(docs, text_col, others, {text_col: "string"}, redact).select(docs.columns)
