"""Finding credentials in text: fixed patterns, and formats learned from what the patterns find."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm.storage import stored

#: Kinds in their order: pattern, group that holds the value, and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: What a learned format may match: long enough, with letters and digits, dots only inside, ``=`` only as padding.
CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])(?=[A-Za-z0-9+/_.-]{14}[A-Za-z0-9+/_.=-]{2})"
    r"(?>[A-Za-z0-9+/_-]+(?:\.+[A-Za-z0-9+/_-]+)*={0,2})(?![=@]*[A-Za-z0-9])"
)
#: Documents that ordinary words are learned from, and credentials of a kind that its format is learned from, at most.
SAMPLE_DOCS, SAMPLE_VALUES = 20_000, 400
#: Characters of the longest value that a format is learned from, which bounds what the driver holds. Longer ones are found all the same.
LONGEST_EXAMPLE = 500
#: Values that a format takes at least: fewer say too little about their kind.
LEAST_VALUES = 14


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every match whose value is long enough, in order."""
    out = []
    for k, (pattern, group, least) in enumerate(PATTERNS.values()):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                out.append((m.start(), k, m.end()))
    return sorted(out)


class FormatAutomaton:
    """A probabilistic automaton over characters, inferred from example strings.

    The examples form a prefix tree.  States are merged, from the root on,
    when the next characters after them differ by no more than chance would
    allow (Hoeffding's bound), and so do the states that follow.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter[str]] = [Counter()]
        for text in examples:
            at = 0
            for char in text:
                self.count[at][char] += 1
                if char not in self.next[at]:
                    self.next[at][char] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                at = self.next[at][char]
            self.count[at][""] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.count[a].total(), self.count[b].total()
            if not n or not m:
                continue
            limit = self._bound * (n**-0.5 + m**-0.5)
            for char in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a][char] / n - self.count[b][char] / m) > limit:
                    return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.count[into].update(self.count[state])
            for char, child in self.next[state].items():
                if char in self.next[into]:
                    todo.append((self.next[into][char], child))
                else:
                    self.next[into][char] = child

    def _merge_states(self) -> None:
        fixed, at = [0], 0
        while at < len(fixed):
            for char in sorted(self.next[fixed[at]]):
                child = self.next[fixed[at]][char]
                if child in fixed:
                    continue
                same = next((state for state in fixed if self._alike(state, child)), None)
                if same is None:
                    fixed.append(child)
                else:
                    self.next[fixed[at]][char] = same
                    self._fold(same, child)
            at += 1
        # Only the states that can still be reached travel to the tasks.
        number, left = {0: 0}, [0]
        for state in left:
            for child in self.next[state].values():
                if child not in number:
                    number[child] = len(left)
                    left.append(child)
        self.next = [{char: number[child] for char, child in self.next[state].items()} for state in left]
        self.count = [self.count[state] for state in left]

    def likelihood(self, text: str) -> float:
        """Mean natural logarithm of the probability of each character; unseen ones count as rare."""
        at, total = 0, 0.0
        for char in text:
            total += math.log((self.count[at][char] + 0.01) / (self.count[at].total() + 1))
            at = self.next[at].get(char, at)
        return total / max(1, len(text))


class CredentialFormats:
    """One automaton for each kind of credential, each with the likelihood that its own examples reach."""

    def __init__(self, values: dict[str, list[str]], words: Iterable[str]):
        self.ordinary = FormatAutomaton(sorted(words)[:SAMPLE_VALUES])
        self.known = []
        for kind, found in sorted(values.items()):
            held, rest = found[::4], [v for i, v in enumerate(found) if i % 4]
            if len(found) >= LEAST_VALUES:
                automaton = FormatAutomaton(rest)
                scores = sorted(automaton.likelihood(v) for v in held)
                self.known.append((kind, automaton, scores[len(scores) // 20] - 0.1))

    def accepts(self, text: str) -> bool:
        """Whether a format explains the text as well as its own credentials, and better than ordinary words do."""
        return any((s := a.likelihood(text)) >= least and s > self.ordinary.likelihood(text) for _, a, least in self.known)


def _with_sample(docs: DataFrame) -> DataFrame:
    """All texts, and whether each belongs to a sample of about ``SAMPLE_DOCS``."""
    share = max(1, math.ceil(docs.count() / SAMPLE_DOCS))
    return docs.select("text", (F.pmod(F.xxhash64("doc_id", "text"), F.lit(share)) == 0).alias("sampled"))


def learn_formats(docs: DataFrame) -> CredentialFormats:
    """Learn formats from the pattern matches in all documents, however rare they are.

    The pattern that finds a value is its label.  The driver gets at most
    ``SAMPLE_VALUES`` values of a kind, chosen by hash among those of up to
    ``LONGEST_EXAMPLE`` characters.  A kind with fewer than ``LEAST_VALUES``
    values teaches no format.  Ordinary words are in
    every text, so a sample of about ``SAMPLE_DOCS`` documents gives enough.
    """

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = list(PATTERNS)
        for batch in batches:
            found = set()
            for text, sampled in zip(batch.column("text").to_pylist(), batch.column("sampled").to_pylist(), strict=True):
                if not text:
                    continue
                for start, k, end in pattern_spans(text):
                    pattern, group, _ = PATTERNS[kinds[k]]
                    found.add((kinds[k], pattern.match(text, start, end)[group]))
                if sampled:
                    found.update(("", w) for w in re.findall(r"[A-Za-z]{6,}", text))
            names, values = zip(*sorted(found), strict=True) if found else ([], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(values, pa.string())], ["kind", "value"]
            )

    values: dict[str, list[str]] = defaultdict(list)
    rows = _with_sample(docs).mapInArrow(examples, "kind string, value string")
    rows = stored(rows.where(F.length("value") <= LONGEST_EXAMPLE).distinct(), "credential-samples")
    for kind in ["", *PATTERNS]:
        part = rows.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(SAMPLE_VALUES)
        values[kind] = [r["value"] for r in part.collect()]
    return CredentialFormats({k: v for k, v in values.items() if k}, values[""])


def find_credentials(docs: DataFrame, formats: CredentialFormats) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``(kind, start, end)`` in code points, for every row.

    Matches of the fixed patterns come with their kind.  Other strings of
    letters and digits that a learned format accepts have the kind ``format``;
    they never overlap a pattern's match.  Null and empty texts have no spans.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*PATTERNS, "format"]
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text) if text else []
                added = [
                    (m.start(), len(PATTERNS), m.end())
                    for m in (CANDIDATE.finditer(text) if text else ())
                    if not any(a < m.end() and m.start() < b for a, _, b in spans) and formats.accepts(m[0])
                ]
                rows.append([{"kind": kinds[k], "start": a, "end": b} for a, k, b in sorted(spans + added)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")
