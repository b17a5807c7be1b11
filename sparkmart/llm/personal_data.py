"""Personal data in texts, from fixed formats and from patterns learned around them.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their formats and
checks. They are the seeds of a bootstrap: the shape of a value, alone or with the word before
or after it, is a pattern. Patterns and the values found in them form a graph on which
confidence passes back and forth: a pattern is as good as the share of known values among all
its values, a value as good as its best pattern. Patterns of high confidence then mark values
that fail the checks, such as a card number with a wrong digit. Where a shape alone is too
common, the words around a value decide.

A value is one word or several neighbouring ones, such as a phone number in groups. Each pattern
holds the shape of a seed, so only runs of as many words as seeds have are looked at.

All of it is DataFrame operations. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.common import stored
from sparkmart.session import read_table

KINDS = ("email", "ip", "card", "phone")

#: A match starts where its first run of characters does, or where the last match ended; any
#: later start in the run would end alike. So a long run is read once.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Neighbouring words that each hold a digit or an @, as every seed does; between them may stand
#: single brackets, dots and hyphens, as in phone numbers.
RUN = (r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
       r"(?:[\x20\x09-\x0D]++(?:[().-]++[\x20\x09-\x0D]++)*+[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)*+")

#: A word of a run: characters that a format may hold, without a label such as ``card:`` before it.
WORD = r"(?<![\p{L}0-9._%+()@-])[._%+()@-]*+[\p{L}0-9][\p{L}0-9._%+()@-]*+"

#: Elements that are gathered, or looked through, at once.
BLOCK = 256

ROUNDS = 2
LEAST_SEEDS = 3
CONFIDENCE = 0.8


def passes(kind: str, match: Column) -> Column:
    """Whether a match of a format passes the check of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)

    def worth(d: Column, i: Column) -> Column:
        twice = 2 * d.cast("int")
        return F.when(i % 2 == 0, d.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), worth)
    total = F.aggregate(each, F.lit(0), lambda a, b: a + b)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(F.lit(False))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks_of(items: Column) -> Column:
    """The items in arrays of ``BLOCK``, the last one shorter and maybe empty.

    An aggregate copies what it has gathered at every step. So long arrays are gathered block by
    block.
    """
    return F.transform(F.sequence(F.lit(0), (F.size(items) / BLOCK).cast("int")),
                       lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))


def running_totals(numbers: Column) -> Column:
    """For each of the numbers, its sum with all before it."""
    def sums(some: Column) -> Column:  # one more than there are numbers: it begins with 0
        return F.aggregate(some, F.array(F.lit(0)), lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v)))

    def joined(blocks: Column) -> Column:
        return bound(sums(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda before: F.flatten(F.transform(
            blocks, lambda b, i: F.transform(F.slice(b, F.lit(2), F.size(b)), lambda v: v + F.get(before, i)))))

    return bound(F.transform(bound(numbers, blocks_of), sums), joined)


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern as ``(start, end, value, last, before, after, next)``, left to right.

    ``before`` and ``after`` are the stretches of text up to the neighbouring matches, ``last``
    and ``next``.
    """
    names = ("value", "last", "before", "after", "next")

    def places(found: Column, between: Column) -> Column:
        lengths = F.transform(found, lambda m, i: F.length(m) + F.length(F.get(between, i)))
        return bound(running_totals(lengths), lambda ends: F.transform(found, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("value"),
            F.get(found, i - 1).alias("last"), F.get(between, i).alias("before"),
            F.get(between, i + 1).alias("after"), F.get(found, i + 1).alias("next"))))

    none = F.array().cast(f"array<struct<start:int,end:int,{','.join(f'{n}:string' for n in names)}>>")
    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, bound(F.split(text, pattern, -1), lambda between: places(found, between))).otherwise(none))


def word_before(m: Column) -> Column:
    """The last word before a match, in lower case and without punctuation."""
    return F.lower(F.regexp_extract(F.concat_ws("", m["last"], m["before"]),
                                    r"(?<![\p{L}0-9])([\p{L}0-9]++)[^\p{L}0-9]*+$", 1))


def word_after(m: Column) -> Column:
    """The first word after a match, in lower case and without punctuation."""
    return F.lower(F.regexp_extract(F.concat_ws("", m["after"], m["next"]), r"^[^\p{L}0-9]*+([\p{L}0-9]++)", 1))


def fixed_spans(text: Column) -> Column:
    """Spans of all formats as ``(start, kind, end, value, left, right)``, by start, then in the
    order of kinds; ``left`` and ``right`` are the words around them."""
    def of(number: int, kind: str) -> Column:
        good = F.filter(located(text, FORMATS[kind]), lambda m: passes(kind, m["value"]))
        return F.transform(good, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"),
            m["value"].alias("value"), word_before(m).alias("left"), word_after(m).alias("right")))

    return F.array_sort(F.concat(*[of(n, k) for n, k in enumerate(KINDS)]))


def shape(value: Column) -> Column:
    """A value with letters as ``a``, up to three digits as ``d`` and each of more as ``9``."""
    letters = F.regexp_replace(F.regexp_replace(value, r"\x20+", " "), r"\p{L}+", "a")
    short = F.regexp_replace(letters, r"(?<![0-9])[0-9]{1,3}(?![0-9])", "d")
    return F.regexp_replace(F.regexp_replace(short, r"d*+a[ad]*+", "a"), "[0-9]", "9")


def runs(text: Column) -> Column:
    """Runs of words that may hold values, as ``(start, end, value, left, right)``."""
    return F.transform(located(text, RUN), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        word_before(m).alias("left"), word_after(m).alias("right")))


def values(run: Column, sizes: list[int]) -> Column:
    """All values of a run that have one of the ``sizes`` in words, as ``(start, end, value, left,
    right)``."""
    def of(words: Column) -> Column:
        def value(i: Column, k: Column) -> Column:
            first, last = F.get(words, i), F.get(words, i + k - 1)
            inner = F.transform(F.slice(words, i + 1, k - 1), lambda w: F.concat(w["value"], w["after"]))
            left, right = word_before(first), word_after(last)
            return F.struct(
                (run["start"] + first["start"]).alias("start"), (run["start"] + last["end"]).alias("end"),
                F.concat(F.array_join(inner, ""), last["value"]).alias("value"),
                F.when(left == "", run["left"]).otherwise(left).alias("left"),
                F.when(right == "", run["right"]).otherwise(right).alias("right"))

        places = F.sequence(F.lit(0), F.size(words))
        return F.flatten(F.transform(F.array(*map(F.lit, sizes)), lambda k: F.transform(
            F.filter(places, lambda i: i + k <= F.size(words)), lambda i: value(i, k))))

    return F.flatten(F.transform(F.array(located(run["value"], WORD)), of))


def instances(rows: DataFrame) -> DataFrame:
    """``row, start, end, value, kind, patterns``: seeds, and other values of a seed's shape.

    ``rows`` have ``row``, ``fixed`` and ``runs``. The kind of values that are no seeds is null.
    Shapes of fewer than ``LEAST_SEEDS`` seeds are left out, as no pattern can grow from them.
    """
    seeds = rows.select("row", F.inline("fixed")).withColumn("shape", shape(F.col("value")))
    words = F.size(F.regexp_extract_all("value", F.lit(WORD), F.lit(0)))
    shapes = stored(seeds.groupBy("shape", words.alias("words")).agg(F.countDistinct("value").alias("n")).where(
        F.col("n") >= LEAST_SEEDS), "pii-shapes")
    sizes = sorted(r["words"] for r in shapes.select("words").distinct().collect())
    columns = ["row", "start", "end", "value", "kind", "left", "right", "shape"]
    found = seeds.select(columns)
    if sizes:
        blocks = F.transform(blocks_of(F.col("fixed")), lambda part: F.struct(
            F.array_min(part["start"]).alias("start"), F.array_max(part["end"]).alias("end"), part.alias("part")))

        def with_seeds(value: Column, blocks: Column) -> Column:
            def meets(span: Column) -> Column:
                return (span["start"] < value["end"]) & (span["end"] > value["start"])

            return F.struct(value.alias("v"), F.filter(F.flatten(F.filter(blocks, meets)["part"]), meets).alias("fixed"))

        found_values = F.flatten(F.transform("runs", lambda run: values(run, sizes)))
        each = rows.select("row", F.explode(bound(blocks, lambda b: F.transform(
            found_values, lambda v: with_seeds(v, b)))).alias("r")).select("row", "r.fixed", "r.v.*")
        head = F.length(F.regexp_extract("value", r"^[^\p{L}0-9+]*+", 0))
        core = F.regexp_replace("value", r"^[^\p{L}0-9+]++|(?<=[\p{L}0-9])[^\p{L}0-9]++$", "")
        others = each.withColumns({
            "start": F.col("start") + head, "end": F.col("start") + head + F.length(core), "value": core}).where(
            ~F.exists("fixed", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start"))))
        found = found.unionByName(others.withColumns({
            "kind": F.lit(None).cast("int"), "shape": shape(F.col("value"))}).select(columns))
    form = F.col("shape")
    return stored(found.join(shapes.select("shape"), "shape", "left_semi").select(
        "row", "start", "end", F.regexp_replace("value", r"\x20+", " ").alias("value"), "kind",
        F.array(form, F.concat("left", F.lit(" _ "), form), F.concat(form, F.lit(" _ "), "right")).alias("patterns")),
        "pii-instances")


def learn_patterns(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns of high confidence and their kinds: ``pattern, kind``.

    ``found`` has a row for each value with its ``patterns``, the bare shape first, and, for seeds,
    a ``kind``. Few values in a context say little, so a context counts as if it held
    ``LEAST_SEEDS`` more values, as many of them known as in the bare shape.
    """
    graph = stored(found.select("value", "kind", F.get("patterns", F.lit(0)).alias("shape"), F.explode(
        "patterns").alias("pattern")).groupBy("value", "shape", "pattern").agg(F.max("kind").alias("kind")), "pii-graph")
    known = graph.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind")).withColumn(
        "trust", F.lit(1.0))
    for left in reversed(range(rounds)):
        met = graph.select("value", "shape", "pattern").join(known, "value", "left")
        trust = met.groupBy("shape", "pattern", "kind").agg(F.sum("trust").alias("sum"), F.count("*").alias("n"))
        total = stored(trust.groupBy("shape", "pattern").agg(
            F.sum("n").alias("all"), F.max(F.struct("sum", "kind")).alias("best")), "pii-trust")
        bare = total.where("pattern = shape").select(
            "shape", F.col("best.kind").alias("main"), (F.col("best.sum") / F.col("all")).alias("share"))
        usual = F.when(F.col("best.kind") == F.col("main"), F.col("share")).otherwise(0.0)
        more = F.when(F.col("pattern") == F.col("shape"), 0).otherwise(LEAST_SEEDS)
        good = stored(total.where(F.col("best.sum") >= LEAST_SEEDS).join(bare, "shape").select(
            "pattern", F.col("best.kind").alias("kind"),
            ((F.col("best.sum") + more * usual) / (F.col("all") + more)).alias("trust")).where(
            F.col("trust") >= CONFIDENCE), "pii-patterns")
        if left:
            reached = graph.where("kind is null").drop("kind").join(good, "pattern")
            new = reached.groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("best"))
            known = stored(known.unionByName(new.select("value", "best.kind", "best.trust")).groupBy("value").agg(
                F.max(F.struct("trust", "kind")).alias("best")).select("value", "best.kind", "best.trust"), "pii-values")
    return good.select("pattern", "kind")


def apart(spans: Column) -> Column:
    """Spans ``(start, back, kind)`` that do not overlap, as ``(start, kind, end)``: from the left,
    and of those with one start the longest. ``back`` is the negative end."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(acc: Column, s: Column) -> Column:
        span = F.struct(s["start"].alias("start"), s["kind"].alias("kind"), (-s["back"]).alias("end"))
        return F.when(s["start"] >= acc["end"], F.struct(
            F.concat(acc["spans"], F.array(span)).alias("spans"), span["end"].alias("end"))).otherwise(acc)

    def add_block(acc: Column, block: Column) -> Column:
        start = F.struct(none.alias("spans"), acc["end"].alias("end"))
        return bound(F.aggregate(block, start, add), lambda new: F.struct(
            F.concat(acc["spans"], F.array(new["spans"])).alias("spans"), new["end"].alias("end")))

    start = F.struct(F.array().cast("array<array<struct<start:int,kind:int,end:int>>>").alias("spans"), F.lit(0).alias("end"))
    return F.aggregate(bound(F.array_sort(spans), blocks_of), start, add_block, lambda acc: F.flatten(acc["spans"]))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fixed`` and ``learned``: arrays of ``(start, kind, end)`` for each document.

    Learned spans never overlap fixed ones or each other. Null texts have none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), fixed_spans(F.col("text")).alias("fixed"),
        runs(F.col("text")).alias("runs")), "pii-spans")
    found = instances(rows)
    good = learn_patterns(found)
    learned = found.where("kind is null").select("row", "start", "end", F.explode("patterns").alias("pattern")).join(
        good, "pattern").groupBy("row", "start", "end").agg(F.min("kind").alias("kind")).groupBy("row").agg(
        apart(F.collect_list(F.struct("start", (-F.col("end")).alias("back"), "kind"))).alias("learned"))
    fixed = F.transform("fixed", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("fixed")
    return rows.select("doc_id", "row", fixed).join(learned, "row", "left").select(
        "doc_id", "fixed", F.coalesce("learned", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("learned"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and the position of each find."""
    found = personal_spans(read_table(spark, data_dir, "documents"))
    kinds = F.transform("fixed", lambda s: s["kind"])
    count = [(F.size("fixed") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{k}")
             for n, k in enumerate(KINDS)]
    return found.select("doc_id", *count, F.sha2(written(F.col("fixed")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("fixed", "learned"))).alias("spans"))
