"""Chat turns recovered from plain transcripts by a hidden Markov model.

Each line of a transcript is emitted by a state: a role, and whether the line opens its turn.
The label in front of a line, if any, and a few features of the line are what a state emits.
Their probabilities are counted on transcripts whose roles are known. Viterbi finds the likeliest
states of a new transcript, and its turns are rendered in one canonical form.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))

#: What may stand before a turn: a name of up to three words and a colon, or a bracketed name.
LABEL = regex.compile(r"^\s*(?:[#*>\-]+\s*)?(?:[\[<(]\s*([\p{L}]{1,20}(?: [\p{L}]{1,20}){0,2})\s*[\])>]:?"
                      r"|([\p{L}]{1,20}(?: [\p{L}]{1,20}){0,2})\s*[*]*:[*]*)\s*")

MARK, MARKED = regex.compile(r"<(\\*)\|"), r"<\\\1|"

#: Labels that open fewer than this share of the known lines are one class.
LEAST_LABEL = 0.001
OTHER_LABEL = "label=*"


class RoleModel(NamedTuple):
    start: np.ndarray
    step: np.ndarray
    emit: dict[str, np.ndarray]  # log probabilities of a feature's value, by state
    other: dict[str, np.ndarray]  # of a value never counted, by feature


def observe(line: str, before: str | None) -> list[str]:
    """Features of a line: its label, what stands before it, how long it is and how it ends."""
    label = LABEL.match(line)
    name = (label[1] or label[2]).lower() if label else ""
    size = min(len(line) // 40, 5)
    return [f"label={name}", f"before={'none' if before is None else 'blank' if not before.strip() else 'text'}",
            f"size={size}", f"end={line.rstrip()[-1:] if line.rstrip()[-1:] in '?!.:' else '-'}"]


def fit(known: DataFrame) -> RoleModel:
    """Count a model on ``(text, states)`` rows, with one index into ``STATES`` for each line.

    Only sums come to the driver: steps between states, and frequent features by state.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text, states in zip(rows["text"], rows["states"]):
                lines, last = (text or "").split("\n"), -1
                for i, (line, state) in enumerate(zip(lines, states)):
                    found.append(("step", last, state))
                    found += [(f, -2, state) for f in observe(line, lines[i - 1] if i else None)]
                    last = state
            yield pd.DataFrame(found, columns=["what", "a", "b"]).astype(
                {"what": "object", "a": "int32", "b": "int32"}).groupby(["what", "a", "b"]).size().reset_index(name="n")

    sums = known.select("text", "states").mapInPandas(count, "what string, a int, b int, n long").groupBy(
        "what", "a", "b").agg(F.sum("n").alias("n"))
    lines = sums.where("what = 'step'").agg(F.sum("n")).first()[0] or 0
    rare = F.col("what").startswith("label=") & (F.col("what") != "label=") & (F.col("all") < LEAST_LABEL * lines)
    counts = sums.join(sums.groupBy("what").agg(F.sum("n").alias("all")), "what").withColumn(
        "what", F.when(rare, OTHER_LABEL).otherwise(F.col("what"))).groupBy("what", "a", "b").agg(F.sum("n").alias("n"))
    steps, emit = np.ones((len(STATES) + 1, len(STATES))), {}
    for what, a, b, n in counts.toLocalIterator():
        if what == "step":
            steps[a, b] += n  # a is -1, the last row, before the first line
        else:
            emit.setdefault(what, np.full(len(STATES), 0.1))[b] += n
    in_state = steps.sum(axis=0)
    steps = np.log(steps / steps.sum(axis=1, keepdims=True))
    features = {f: v / in_state for f, v in emit.items()}
    other = {f: np.full(len(STATES), np.log(0.1)) - np.log(in_state) for f in ("label", "before", "size", "end")}
    if OTHER_LABEL in features:
        other["label"] = np.log(features[OTHER_LABEL])
    return RoleModel(steps[-1], steps[:-1], {f: np.log(v) for f, v in features.items()}, other)


def viterbi(lines: list[str], model: RoleModel) -> list[int]:
    """The likeliest state of each line. A transcript's first line opens a turn."""
    seen = np.stack([sum(model.emit.get(f, model.other[f.split("=")[0]]) for f in observe(
        line, lines[i - 1] if i else None)) for i, line in enumerate(lines)])
    opens = np.array([0.0 if s[1] else -np.inf for s in STATES])
    best, back = model.start + seen[0] + opens, []
    for x in seen[1:]:
        ways = best[:, None] + model.step
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + x
    path = [int(best.argmax())]
    for b in reversed(back):
        path.append(int(b[path[-1]]))
    return path[::-1]


def turns(text: str, model: RoleModel) -> list[dict]:
    """Turns of a transcript as ``role`` and ``text``, labels and outer blank lines removed."""
    if not text.strip():
        return []
    lines, out = text.split("\n"), []
    last = None
    for line, state in zip(lines, viterbi(lines, model)):
        role, opens = STATES[state]
        if opens or role != last:
            out.append((role, [LABEL.sub("", line, count=1) if opens else line]))
        else:
            out[-1][1].append(line)
        last = role
    return [{"role": role, "text": "\n".join(part).strip()} for role, part in out]


def render(found: list[dict]) -> str:
    """The canonical form: each turn between a line with its role and an end mark.

    Marks in a turn's own text get a backslash behind their ``<``, one more if they have some, so
    no text can open or end a turn, and taking one away gives the text back.
    """
    return "".join(f"<|{t['role']}|>\n{MARK.sub(MARKED, t['text'])}\n<|end|>\n" for t in found)


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Add ``turns``, an array of ``(role, text)``, and ``chat``, their canonical form.

    A null or blank transcript has no turns and an empty form.
    """
    kept = transcripts.withColumn("turns", F.lit(None).cast("array<struct<role:string,text:string>>")).withColumn(
        "chat", F.lit(None).cast("string"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [turns(t if isinstance(t, str) else "", model) for t in rows["text"]]
            yield rows.assign(turns=found, chat=[render(f) for f in found])

    return transcripts.mapInPandas(parse, kept.schema)
