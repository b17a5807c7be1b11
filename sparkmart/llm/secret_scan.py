"""Secrets in texts, from fixed formats and from the grammar of the credentials found by them.

Assigned passwords and tokens, access keys and long hexadecimal numbers are found by their
formats. Their values are labelled examples of three kinds of credentials. From each kind, and
from ordinary words, a probabilistic automaton is inferred: the examples form a prefix tree, and
states are merged when what follows them does not differ statistically. Every other long string
in the texts is then scored by its likelihood under each automaton. Where one kind of credential
explains it far better than ordinary words do, it is a secret as well, even without a name before
it.

Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import slices, stored
from sparkmart.session import read_table

KINDS = ("assign", "access", "hex")


def either_case(word: str) -> str:
    """A pattern for a word in ASCII letters of either case."""
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


#: Parts of the names before assigned values, one of which a text with such a name holds.
NAME_PARTS = ("passw", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    f"(?:{'|'.join(map(either_case, ('password', 'passwd', 'secret', 'token', 'api_?key')))})"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX_NUMBER = re.compile("[0-9a-f]+")
LEAST_VALUE, LEAST_ACCESS_KEY, LEAST_HEX = 6, 20, 24

#: Strings that are scored: at least this long, with letters and digits, and no part of an
#: address or a path.
LEAST_CANDIDATE = 16
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=@.:-])(?=[^0-9\s]*[0-9])(?=[^A-Za-z\s]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}+(?![@:]|\.\w)")

#: Distinct values of each kind, and ordinary words, that the automata are inferred from, at most.
SAMPLE = 2000
LEAST_EXAMPLES = 10
LONGEST_EXAMPLE = 256
#: Chance at which two equal states would be kept apart.
ALPHA = 0.01
#: How many times likelier a string must be as a credential than as an ordinary word.
ODDS = 1e9

#: Letters and digits of one class are equally likely; every other character is its own class.
CLASSES = {c: name for name, chars in {
    "0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF",
    "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars}
SIZES = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20}

SPAN = "start: int, kind: int, end: int"
SPANS = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "kind", "end")]))
FOUND = pa.schema([
    ("doc_id", pa.int64()), ("fixed", pa.list_(pa.struct([*SPANS.value_type, pa.field("value", pa.string())]))),
    ("others", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))),
    ("word", pa.string())])


class Automaton(NamedTuple):
    """For each state, how often strings end there and, by class, the next state and how often."""

    ends: list[int]
    moves: list[dict[str, tuple[int, int]]]

    def log_likelihood(self, text: str) -> float:
        """Of a whole string; what no example did is given a hundredth of an example."""
        state, total = 0, 0.0
        for char in [CLASSES.get(c, c) for c in text] + [""]:
            moves = self.moves[state]
            seen = self.ends[state] + sum(n for _, n in moves.values())
            to, n = moves.get(char, (state, 0)) if char else (state, self.ends[state])
            total += np.log((n + 0.01) / (seen + 1)) - np.log(SIZES.get(char, 1))
            state = to
        return float(total)


def infer(examples: Iterable[str], alpha: float = ALPHA) -> Automaton:
    """Merge the states of the examples' prefix tree whose futures are compatible.

    States are settled from the root outwards. Each next one joins the first settled state from
    which it does not differ by Hoeffding's bound, neither itself nor in any state after it.
    """
    ends, moves = [0], [{}]
    for text in sorted(examples):
        state = 0
        for char in text:
            char = CLASSES.get(char, char)
            if char not in moves[state]:
                ends.append(0)
                moves.append({})
                moves[state][char] = [len(ends) - 1, 0]
            moves[state][char][1] += 1
            state = moves[state][char][0]
        ends[state] += 1
    width = np.sqrt(0.5 * np.log(2 / alpha))

    def alike(a: int, b: int) -> bool:
        left = [(a, b)]
        while left:
            a, b = left.pop()
            x, y = (ends[s] + sum(n for _, n in moves[s].values()) for s in (a, b))
            bound = width * (x ** -0.5 + y ** -0.5)
            if abs(ends[a] / x - ends[b] / y) > bound:
                return False
            for char in moves[a].keys() | moves[b].keys():
                (to, n), (other, m) = moves[a].get(char, (-1, 0)), moves[b].get(char, (-1, 0))
                if abs(n / x - m / y) > bound:
                    return False
                if n and m:
                    left.append((to, other))
        return True

    def fold(into: int, state: int) -> None:
        left = [(into, state)]
        while left:
            a, b = left.pop()
            ends[a] += ends[b]
            for char, (to, n) in moves[b].items():
                if char in moves[a]:
                    moves[a][char][1] += n
                    left.append((moves[a][char][0], to))
                else:
                    moves[a][char] = [to, n]

    settled, place = [0], 0
    while place < len(settled):
        for char in sorted(moves[settled[place]]):
            edge = moves[settled[place]][char]
            if edge[0] in settled:
                continue
            same = next((s for s in settled if alike(s, edge[0])), None)
            if same is None:
                settled.append(edge[0])
            else:
                state, edge[0] = edge[0], same
                fold(same, state)
        # a merge may have given an earlier state new moves
        place = next((i for i, s in enumerate(settled) if any(to not in settled for to, _ in moves[s].values())), len(settled))
    number = {s: i for i, s in enumerate(settled)}
    return Automaton([ends[s] for s in settled],
                     [{c: (number[to], n) for c, (to, n) in moves[s].items()} for s in settled])


def fixed_spans(text: str, long: bool = True) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of all fixed formats, by start, then in the order of kinds."""
    found = []
    folded = text.lower()
    if any(part in folded for part in NAME_PARTS):
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_VALUE]
    if long:
        for kind, pattern, least in ((1, ACCESS_KEY, LEAST_ACCESS_KEY), (2, HEX_NUMBER, LEAST_HEX)):
            found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text) if m.end() - m.start() >= least]
    return sorted(found)


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, fixed, others, word``: spans of fixed formats, further candidates, and one
    ordinary word from the middle of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                words = text.split()
                long = max(map(len, words), default=0) >= LEAST_CANDIDATE
                fixed, others = fixed_spans(text, long), []
                if long:
                    others = [(m.start(), m.end(), m[0]) for m in CANDIDATE.finditer(text)
                              if not any(s[0] < m.end() and m.start() < s[2] for s in fixed)]
                rows.append({"doc_id": doc_id, "fixed": [dict(zip(("start", "kind", "end", "value"), s)) for s in fixed],
                             "others": [dict(zip(("start", "end", "value"), s)) for s in others],
                             "word": words[len(words) // 2] if words else None})
            yield pa.RecordBatch.from_pylist(rows, FOUND)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, fixed array<struct<{SPAN}, value: string>>, "
             "others array<struct<start: int, end: int, value: string>>, word string")


def infer_grammars(found: DataFrame, sample: int = SAMPLE) -> dict[int, Automaton]:
    """An automaton for each kind of credential, by its place in ``KINDS``, and for words (-1).

    Each comes from at most ``sample`` distinct values of up to ``LONGEST_EXAMPLE`` characters,
    drawn by their hashes. Kinds with fewer than ``LEAST_EXAMPLES`` have none.
    """
    values = found.select(F.inline("fixed")).select("kind", "value").unionByName(
        found.select(F.lit(-1).alias("kind"), F.col("word").alias("value")).where("word is not null"))
    values = stored(values.where(F.length("value") <= LONGEST_EXAMPLE).distinct(), "credential-examples")
    grammars = {}
    for kind in (-1, *range(len(KINDS))):
        some = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample)
        examples = [r["value"] for r in some.select("value").collect()]
        if len(examples) >= LEAST_EXAMPLES:
            grammars[kind] = infer(examples)
    return grammars


def judge(found: DataFrame, grammars: dict[int, Automaton], odds: float = ODDS) -> DataFrame:
    """``doc_id, fixed, learned``: the candidates that a credential's grammar explains better than
    that of words, by at least ``odds`` to 1, with the kind that explains them best."""
    shared, least = found.sparkSession.sparkContext.broadcast(grammars), float(np.log(odds))

    def best(value: str) -> int | None:
        known = [(g.log_likelihood(value), -k) for k, g in shared.value.items() if k >= 0]
        if not known or -1 not in shared.value:
            return None
        score, kind = max(known)
        return -kind if score - shared.value[-1].log_likelihood(value) >= least else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = [[{"start": o["start"], "kind": kind, "end": o["end"]} for o in others
                        if (kind := best(o["value"])) is not None] for others in batch["others"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["fixed"], pa.array(learned, SPANS)],
                                  names=["doc_id", "fixed", "learned"])

    spans = F.transform("fixed", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "kind", "end")]))
    return found.select("doc_id", spans.alias("fixed"), "others").mapInArrow(
        run, f"doc_id long, fixed array<struct<{SPAN}>>, learned array<struct<{SPAN}>>")


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fixed`` and ``learned``: arrays of ``(start, kind, end)`` for each document.

    Learned spans never overlap fixed ones or each other. Null, empty and white texts have none.
    Repeated rows each give a row. Other columns are ignored, whatever their names.
    """
    found = stored(scan(docs), "secret-candidates")
    return judge(found, infer_grammars(found))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and the position of each find."""
    kinds = F.transform("fixed", lambda s: s["kind"])
    count = [(F.size("fixed") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
             for n, kind in enumerate(KINDS)]
    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *count, F.sha2(written(F.col("fixed")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("fixed", "learned"))).alias("spans"))
