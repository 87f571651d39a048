"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in text.

Strict patterns give the base findings. Looser generators then propose further,
overlapping spans: numbers inside longer digit chains, phone numbers without a
country code, addresses spelled with "(at)". Boosted trees over each span's format
and surroundings, fitted to generated labelled examples, score these; a threshold per
kind, set for high precision on further examples, decides which are added.

Everything but the fitting runs as column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.personal_data_examples import examples
from stockyard.llm.text_columns import whole_text

KINDS = ("email", "ip", "card", "phone")
#: The strict patterns. Possessive repeats and the look-behind keep each linear in the
#: text's length: a later start within the same run could not match where the first fails.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The generators of further spans.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++"
             r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: Words that often stand before personal data, in the four languages of the corpus, perhaps with "is" after them.
CUES = (r"(?i)(?:e-?mail|correo|tel|phone|call|fax|mobil|handy|card|carte|karte|tarjeta|visa|server|host|ip)"
        r"(?:[^A-Za-z]+(?:is|es|ist|est))?[^A-Za-z]*$")
FEATURES = ("valid", "plus", "separated", "cue", "joined", "usual_size", "spelled")


_SPANS = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _scan(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Walk over an array with a running state; ``step`` gives the next state and what to return for an item.

    Results of type ``kind`` (an array) are gathered in blocks, as appending copies the array appended to.
    """
    block = 256
    none = F.array().cast(kind)

    def one(done: Column, item: Column) -> Column:
        state, out = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["out"], F.array(out)).alias("out"))

    def many(done: Column, part: Column) -> Column:
        return _with(F.aggregate(part, F.struct(done["state"].alias("state"), none.alias("out")), one), lambda new: F.struct(
            new["state"].alias("state"), F.concat(done["out"], F.array(new["out"])).alias("out")))

    parts = _with(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / block).cast("int")),
        lambda i: F.slice(all_items, i * block + 1, F.lit(block))))
    start = F.struct(first.alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
    return F.flatten(F.aggregate(F.filter(parts, lambda part: F.size(part) > 0), start, many, lambda done: done["out"]))


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches with their start, end and the text just before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def pieces(between: Column) -> Column:
        n = F.size(between) - 1
        left = F.zip_with(found, F.slice(between, F.lit(1), n), lambda match, gap: F.struct(
            match.alias("match"), F.length(gap).alias("gap"), F.right(gap, F.lit(24)).alias("before")))
        return F.zip_with(left, F.slice(between, F.lit(2), n), lambda piece, gap: F.struct(
            piece["match"].alias("match"), piece["gap"].alias("gap"), piece["before"].alias("before"),
            F.left(gap, F.lit(1)).alias("after")))

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + piece["gap"]
        end = start + F.length(piece["match"])
        return end, F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"),
                             piece["before"].alias("before"), piece["after"].alias("after"))

    every = _scan(_with(F.split(text, pattern, -1), pieces), F.lit(0), place, _SPANS)
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast(_SPANS))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    backwards = F.split(F.reverse(digits), "")
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


#: What a match of each kind must fulfil to count.
VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: F.forall(F.split(match, r"\."), lambda part: part.rlike(
        "^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda match: F.length(_digits(match)).between(14, 19) & _passes_luhn(_digits(match)),
    "phone": lambda match: F.length(_digits(match)).between(10, 15),
}


def _features(kind: str, span: Column) -> Column:
    """The span's format and surroundings as one bit per name in ``FEATURES``."""
    match = span["match"]
    size = F.length(_digits(match))
    usual = {"email": match.rlike(r"(?:\.|\(dot\)|\[dot\]) ?[A-Za-z]{2,}$"), "ip": size >= 7, "card": size == 16, "phone": size >= 10}[kind]
    bits = [VALID[kind](match), match.startswith("+"), match.rlike(r"[0-9][ ().-]+[0-9]"), span["before"].rlike(CUES),
            span["before"].rlike("[A-Za-z0-9@._-]$") | span["after"].rlike("^[A-Za-z0-9@_]"), usual,
            match.rlike(r"\(|\[")]
    return sum((F.when(bit, 1 << i).otherwise(0) for i, bit in enumerate(bits)), F.lit(0))


def _valid_spans(number: int, kind: str) -> Column:
    return F.transform(F.filter(f"base_{kind}", lambda s: VALID[kind](s["match"])),
                       lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))


def _proposed_spans(number: int, kind: str) -> Column:
    return F.transform(f"loose_{kind}", lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"), _features(kind, s).alias("features")))


def find_spans(docs: DataFrame) -> DataFrame:
    """Base findings and candidate spans of every text: doc_id, base and proposed.

    ``base`` holds (start, kind number, end); ``proposed`` adds the features.
    """
    text = whole_text(F.col("text"))
    found = docs.select("doc_id", *[_matches(text, BASE[kind]).alias(f"base_{kind}") for kind in KINDS],
                        *[_matches(text, LOOSE[kind]).alias(f"loose_{kind}") for kind in KINDS])
    base = [_valid_spans(n, kind) for n, kind in enumerate(KINDS)]
    proposed = [_proposed_spans(n, kind) for n, kind in enumerate(KINDS)]
    return found.select("doc_id", F.array_sort(F.concat(*base)).alias("base"), F.concat(*proposed).alias("proposed"))


@dataclass
class SpanModel:
    """Boosted trees of two levels: (first bit, second bit, four leaf values), and a threshold per kind."""

    bias: float
    trees: list[tuple[int, int, tuple[float, ...]]]
    thresholds: list[float]

    def score(self, code: int) -> float:
        """Log-odds that a span with these feature bits is personal data."""
        return self.bias + sum(leaves[2 * (code >> a & 1) + (code >> b & 1)] for a, b, leaves in self.trees)

    def column(self, code: Column) -> Column:
        """:meth:`score` as a column expression."""
        def bit(i: int) -> Column:
            return F.shiftright(code, i).bitwiseAND(F.lit(1))

        return sum((F.get(F.array(*map(F.lit, leaves)), 2 * bit(a) + bit(b)) for a, b, leaves in self.trees), F.lit(self.bias))


def _code(kind: int, features: int) -> int:
    """Feature bits followed by one bit for each kind."""
    return features | 1 << (len(FEATURES) + kind)


def _cells(counts: list[tuple[int, int, bool, int]]) -> dict[int, list[float]]:
    """Numbers of other and of personal spans for each code."""
    cells: dict[int, list[float]] = {}
    for kind, features, personal, n in counts:
        cells.setdefault(_code(kind, features), [0.0, 0.0])[bool(personal)] += n
    return cells


def fit(counts: list[tuple[int, int, bool, int]], held_out: list[tuple[int, int, bool, int]] | None = None,
        rounds: int = 30, rate: float = 0.5, precision: float = 0.98) -> SpanModel:
    """Boost trees on (kind, features, personal, count) rows and calibrate each kind's threshold.

    Thresholds are set on the ``held_out`` rows, or on ``counts`` without any. From the threshold on, at least ``precision`` of a kind's spans are personal data at
    every single score; without any such score the kind gets no further spans.
    """
    cells = _cells(counts)
    positive, total = sum(c[1] for c in cells.values()), sum(map(sum, cells.values()))
    model = SpanModel(math.log((positive + 1) / (total - positive + 1)), [], [math.inf] * len(KINDS))
    bits = range(len(FEATURES) + len(KINDS))
    for _ in range(rounds if cells else 0):
        slopes = {}
        for code, (no, yes) in cells.items():
            p = 1 / (1 + math.exp(-model.score(code)))
            slopes[code] = (yes - (no + yes) * p, (no + yes) * p * (1 - p))
        best = (-1.0, 0, 0, (0.0,) * 4)
        for a in bits:
            for b in bits[a + 1:]:
                sums = [[0.0, 1.0] for _ in range(4)]
                for code, (slope, curve) in slopes.items():
                    leaf = sums[2 * (code >> a & 1) + (code >> b & 1)]
                    leaf[0] += slope
                    leaf[1] += curve
                gain = sum(g * g / h for g, h in sums)
                if gain > best[0]:
                    best = (gain, a, b, tuple(rate * g / h for g, h in sums))
        model.trees.append(best[1:])
    cells = cells if held_out is None else _cells(held_out)
    for kind in range(len(KINDS)):
        levels: dict[float, list[float]] = {}
        for code, cell in cells.items():
            if code >> (len(FEATURES) + kind) & 1:
                level = levels.setdefault(model.score(code), [0.0, 0.0])
                level[0] += cell[0]
                level[1] += cell[1]
        for score, (no, yes) in sorted(levels.items(), reverse=True):
            if yes < precision * (yes + no):
                break
            model.thresholds[kind] = score
    return model


def learn(spark: SparkSession, per_form: int = 300) -> SpanModel:
    """The model fitted to two of three generated examples and calibrated on the third."""
    made = [(i, text, KINDS.index(kind), personal) for i, (kind, text, personal) in enumerate(examples(per_form))]
    texts = spark.createDataFrame(made, "doc_id int, text string, kind int, personal boolean")
    spans = find_spans(texts).select("doc_id", F.explode("proposed").alias("s")).select("doc_id", "s.kind", "s.features")
    counts = spans.join(texts, ["doc_id", "kind"]).groupBy("kind", "features", "personal", F.expr("doc_id % 3 = 0").alias("held_out")).count()
    rows = sorted(counts.collect())
    return fit(*[[(r["kind"], r["features"], r["personal"], r["count"]) for r in rows if r["held_out"] == held] for held in (False, True)])


def _apart(base: Column, proposed: Column) -> Column:
    """The ``proposed`` spans that overlap none of ``base``, in two walks over all spans by their start."""
    kind = "array<struct<start:int,added:int,kind:int,end:int,free:boolean>>"

    def marked(spans: Column, added: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(added).alias("added"), s["kind"].alias("kind"),
                                                     s["end"].alias("end"), F.lit(True).alias("free")))

    def walk(edge: Column, span: Column, next_edge: Column, free: Column) -> tuple[Column, Column]:
        return F.when(span["added"] == 0, next_edge).otherwise(edge), F.struct(
            span["start"].alias("start"), span["added"].alias("added"), span["kind"].alias("kind"), span["end"].alias("end"),
            (span["free"] & free).alias("free"))

    forward = _scan(F.array_sort(F.concat(marked(base, 0), marked(proposed, 1))), F.lit(0), lambda reach, s: walk(
        reach, s, F.greatest(reach, s["end"]), reach <= s["start"]), kind)
    both = _scan(F.reverse(forward), F.lit(2 ** 31 - 1), lambda following, s: walk(
        following, s, s["start"], following >= s["end"]), kind)
    return F.transform(F.filter(both, lambda s: (s["added"] == 1) & s["free"]), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text), as code-point spans.

    Returns doc_id, base (strict findings) and spans (those and the added ones), both
    arrays of (start, kind, end) in that order, ``kind`` being an index into ``KINDS``
    and ``end`` exclusive. Added spans never overlap a base finding. Null and empty
    texts have no spans, and each row gives one, repeated rows included.
    """
    found = find_spans(docs).checkpoint()
    model = learn(docs.sparkSession)
    limits = F.array(*[F.lit(limit) for limit in model.thresholds])

    def likely(span: Column) -> Column:
        code = span["features"].bitwiseOR(F.get(F.array(*[F.lit(_code(k, 0)) for k in range(len(KINDS))]), span["kind"]))
        return model.column(code) >= F.get(limits, span["kind"]) - 1e-9

    more = _apart(F.col("base"), F.filter("proposed", likely))
    return found.select("doc_id", "base", F.when(F.size("proposed") == 0, F.col("base")).otherwise(
        F.array_sort(F.concat("base", more))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
