"""Personal data in texts by weak supervision, in DataFrame functions alone.

Strict patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers, which always count. Looser patterns propose much
more: other numbers, dates, names, spelled-out addresses. Most of that is not
personal. Three labelers judge every span by its form, by lists of known codes
and words, and by the words before it; each may say yes, no or nothing.
Expectation-maximisation estimates from their agreement how reliable each one
is and how likely each span is personal. These probabilities train a naive
Bayes classifier on other traits of the spans (their size, their digits, the
word before them), which decides on the looser ones, also where no labeler has
an opinion.

A text's matches and the gaps between them, both from the same pattern, give
the places of the matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds that always count if they pass their check, with what a text must hold, and their patterns. A lookbehind lets a
#: match start only where a longer one can't, which also keeps the search linear.
STRICT = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Kinds that the classifier decides on. Patterns begin with a character, so that most places are left at once.
LOOSE = {
    "local_phone": ("-", r"(?<![0-9A-Za-z+().=-])(?<![0-9)][\x20])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z-])"),
    "national_id": ("-", r"(?<![0-9A-Za-z.=-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"),
    "date": ("", r"[0-9](?<![0-9A-Za-z.=/-][0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./-][0-9]{1,2}[./-][0-9]{4})(?![0-9A-Za-z/-])"),
    "number": ("", r"[0-9](?<![0-9A-Za-z.+=/-][0-9])(?<![0-9]\x20[0-9])[0-9]{6,17}+(?![0-9A-Za-z/-])"),
    "spelled_email": ("dot", r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?(?:\(at\)|\[at\]|\x20at\x20|(?<=\x20)at\x20)\x20?[A-Za-z0-9-]++\x20?(?:\(dot\)|\[dot\]|(?<=\x20)dot)\x20?[A-Za-z]{2,}+"),
    "name": ("", r"[A-Z](?<=[a-z,.]\x20[A-Z])[a-z\u00DF-\u00FF]++(?:\x20[A-Z]\.)?\x20[A-Z][a-z\u00DF-\u00FF]++"),
}
_PATTERNS = STRICT | LOOSE

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Each labeler says yes to a span that fits its first pattern, else no to one that fits the second, else nothing.
_ANY, _NONE = "", "(?!)"
#: By the span's form. Strict kinds have passed their check.
_FORM = {
    "local_phone": (r"^\(", _NONE), "national_id": (_NONE, _NONE), "date": (_NONE, _ANY), "number": (_NONE, r"^0|([0-9])\1{4}"),
    "spelled_email": (r"[(\[]", _NONE), "name": (r"\x20[A-Z]\.\x20", r"^(\S+)\x20\1$"),
}
#: Frequent given names and words that begin sentences or titles, in four languages.
GIVEN_NAMES = (
    "James John Robert Michael William David Richard Thomas Mary Patricia Jennifer Linda Elizabeth Susan Jessica Sarah Anna Emma "
    "Hans Peter Klaus Wolfgang Stefan Andreas Monika Sabine Petra Ursula Jean Pierre Michel Philippe Marie Nathalie Isabelle Sylvie "
    "Antonio Manuel Francisco Javier Carmen Josefa Isabel Dolores"
).split()
COMMON_WORDS = (
    "The Of And To In For With On At By From This That It Is Was As Der Die Das Und Ein Eine Von Mit Im Le La Les Des Et Un Une Du "
    "El Los Las Del Con Por Para Monday Sunday January March April May June July August United New North South East West"
).split()
#: By lists: endings of domains, first digits of card issuers, calling codes in use, numbers never given out, and words.
_LISTS = {
    "email": (r"(?i)\.(?:com|org|net|edu|gov|info|biz|io|de|fr|es|uk|it|nl|eu|ch|at|us|ca|cn|jp|in|br|ru)$", _NONE),
    "ip": (r"^(?!0|10\.|127\.|22[4-9]|2[3-5])", _ANY),
    "card": (r"^[3-6]", _ANY),
    "phone": (r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", _ANY),
    "local_phone": (r"^\(?[2-9]", _ANY),
    "national_id": (r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", _ANY),
    "date": (_NONE, _NONE), "number": (_NONE, _NONE), "spelled_email": (r"(?i)(?:com|org|net|edu|de|fr|es|uk)$", _NONE),
    "name": (f"^(?:{'|'.join(GIVEN_NAMES)})\\b", f"\\b(?:{'|'.join(COMMON_WORDS)})\\b"),
}
_NO_PERSON = r"(?i)\b(?:order|invoice|part|item|model|version|page|no|nr|ref|id|code|chapter|isbn)\b(?:\W+\w+){0,2}\W*$"
#: By what stands before.
_CONTEXT = {
    "email": (r"(?i)(?:mail|contact|write|address|reach)", _NONE), "ip": (r"(?i)\b(?:ip|host|server|address|from|login)\b", _NONE),
    "card": (r"(?i)(?:card|visa|payment|credit|pay)", _NO_PERSON), "phone": (r"(?i)(?:phone|call|tel|mobile|fax|contact)", _NONE),
    "local_phone": (r"(?i)(?:phone|call|tel|mobile|fax|contact|reach)", _NO_PERSON), "national_id": (r"(?i)(?:ssn|social|security|tax|id\b)", _NO_PERSON),
    "date": (r"(?i)\b(?:born|birth|dob|geboren|n\u00E9e?|nacid[oa])\b", _NONE), "number": (r"(?i)(?:phone|call|tel|mobile|account|iban|ssn|passport)", _NO_PERSON),
    "spelled_email": (r"(?i)(?:mail|contact|write|reach)", _NONE),
    "name": (r"(?i)\b(?:mrs?|ms|dr|prof|herr|frau|mme|se\u00F1ora?|named?|called|by|dear)\b\.?\x20?$", _NONE),
}
#: Traits of a span that the classifier learns from, each a number below this bound.
_TRAITS = {"digits": 20, "size": 16, "cue": 256}
#: Characters before a span in which its context is looked for.
_BEFORE = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass Luhn's check."""
    digits = F.reverse(_digits(value))
    def term(k: Column) -> Column:
        d = F.substring(digits, k + 1, F.lit(1)).cast("int")
        return F.when(k % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda n, k: n + term(k)) % 10 == 0


def _form(kind: str, value: Column) -> Column:
    """Whether a match has the right form; a strict match without it is dropped."""
    if kind == "ip":
        return value.rlike(f"^{_OCTET}(?:\\.{_OCTET}){{3}}$")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _cut(text: Column, kind: str) -> Column:
    """The gaps between matches, each with the match after it; null if there is no match."""
    needed, pattern = _PATTERNS[kind]
    here = text.contains(needed) if needed else F.lit(True)
    if kind not in ("name", "spelled_email"):
        here = here & text.rlike("[0-9@]")
    return F.when(here & text.rlike(pattern), F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")))


def _spans(cut: Column, kind: str) -> Column:
    """Matches of the right form as structs: kind, start, end (in characters, end exclusive), votes, and their traits."""
    empty = F.array().cast("array<struct<start: bigint, end: bigint, value: string, before: string>>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("found"))

    def add(state: Column, piece: Column) -> Column:
        first = state["at"] + F.length(piece["gap"])
        last = first + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(first.alias("start"), last.alias("end"), piece["value"].alias("value"), F.right(piece["gap"], F.lit(_BEFORE)).alias("before"))
        return F.struct(last.alias("at"), F.when(piece["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    found = F.filter(F.aggregate(F.coalesce(cut, F.array().cast("array<struct<gap: string, value: string>>")), start, add, lambda s: s["found"]), lambda s: _form(kind, s["value"]))
    def vote(labeler: dict, value: Column) -> Column:
        yes, no = labeler.get(kind, (_ANY, _NONE))
        return F.when(value.rlike(yes), 1).when(value.rlike(no), 0).otherwise(2)

    word = lambda s: F.lower(F.regexp_extract(s["before"], r"(\p{L}+)\P{L}*$", 1))
    return F.transform(found, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        (vote(_FORM, s["value"]) * 9 + vote(_LISTS, s["value"]) * 3 + vote(_CONTEXT, s["before"])).alias("votes"),
        F.least(F.length(_digits(s["value"])), F.lit(_TRAITS["digits"] - 1)).alias("digits"),
        F.least(F.shiftright(F.length(s["value"]), 1), F.lit(_TRAITS["size"] - 1)).alias("size"),
        F.pmod(F.xxhash64(word(s)), F.lit(_TRAITS["cue"])).cast("int").alias("cue")))


def candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns) and ``spans``: all matches of both sorts, by kind as listed above, then start."""
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    row = F.struct(*(docs[c] for c in keep)).alias("row")
    cuts = docs.select(row, *(_cut(text, kind).alias(kind) for kind in _PATTERNS))
    return cuts.select("row", F.concat(*(_spans(F.col(kind), kind) for kind in _PATTERNS)).alias("spans"))


@dataclass
class SpanClassifier:
    """Log-odds of personal data: of each kind, and of each value of each trait."""

    kinds: dict[str, float] = field(default_factory=dict)
    traits: dict[str, list[float]] = field(default_factory=dict)

    def accepts(self, span: Column) -> Column:
        total = F.lit(-math.inf)
        for kind, odds in self.kinds.items():
            total = F.when(span["kind"] == kind, odds).otherwise(total)
        for name, odds in self.traits.items():
            total = total + F.get(F.lit(odds), span[name])
        return total > 0


def estimate(cells: dict[tuple[str, int], float], rounds: int = 100) -> dict[tuple[str, int], float]:
    """Probability that a span of some kind with some votes is personal data, by expectation-maximisation.

    ``votes`` has a digit to base 3 for each labeler: 0 no, 1 yes, 2 nothing.
    A labeler says each with one probability for personal data and another
    for the rest. The first guess is the share of yes among the votes; without
    any it is low.
    """
    said = {cell: (cell[1] // 9, cell[1] // 3 % 3, cell[1] % 3) for cell in cells}
    truth = {cell: (0.1 + votes.count(1)) / (0.5 + votes.count(0) + votes.count(1)) for cell, votes in said.items()}
    kinds = {kind for kind, _ in cells}
    for _ in range(rounds):
        share = {k: (0.2 + sum(n * truth[c] for c, n in cells.items() if c[0] == k)) / (1 + sum(n for c, n in cells.items() if c[0] == k)) for k in kinds}
        yes = sum(n * truth[c] for c, n in cells.items())
        no = sum(cells.values()) - yes
        rate = [[((sum(n * truth[c] for c, n in cells.items() if said[c][k] == v) + (1.5, 2.5, 2)[v]) / (yes + 6),
                  (sum(n * (1 - truth[c]) for c, n in cells.items() if said[c][k] == v) + (2.5, 1.5, 2)[v]) / (no + 6)) for v in range(3)] for k in range(3)]
        for cell, votes in said.items():
            a, b = share[cell[0]], 1 - share[cell[0]]
            for k, vote in enumerate(votes):
                a, b = a * rate[k][vote][0], b * rate[k][vote][1]
            truth[cell] = a / (a + b)
    return truth


def learn(docs: DataFrame) -> SpanClassifier:
    """Estimate the labelers and train the classifier on the spans of all ``docs``; repeated rows count as often as they occur."""
    spans = candidates(docs, []).select(F.explode("spans").alias("s")).select("s.*")
    traits = F.explode(F.array(F.struct(F.lit("").alias("trait"), F.lit(0).alias("value")), *(
        F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in _TRAITS)))
    # A row for each kind, votes and value of a trait.
    rows = spans.select("kind", "votes", traits.alias("t")).groupBy("kind", "votes", "t.trait", "t.value").count().collect()
    truth = estimate({(r["kind"], r["votes"]): r["count"] for r in rows if not r["trait"]})
    odds = lambda yes, no: math.log((yes + 0.2) / (no + 0.8))
    sums: dict[tuple, list[float]] = {}
    for r in rows:
        share = truth[r["kind"], r["votes"]]
        for key in ((r["kind"],),) if not r["trait"] else ((r["trait"], r["value"]), (r["trait"],)):
            total = sums.setdefault(key, [0.0, 0.0])
            total[0] += r["count"] * share
            total[1] += r["count"] * (1 - share)
    found = SpanClassifier({kind: odds(*sums[kind,]) for kind in LOOSE if (kind,) in sums})
    for name, size in _TRAITS.items():
        yes, no = sums.get((name,), (0.0, 0.0))
        value = lambda k: sums.get((name, k), (0.0, 0.0))
        found.traits[name] = [math.log((value(k)[0] + 1) / (yes + size) / ((value(k)[1] + 1) / (no + size))) for k in range(size)]
    return found


def personal_data(docs: DataFrame, classifier: SpanClassifier, keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns) and ``spans`` of personal data: kind, start, end (in characters, end exclusive).

    They come by kind, then start. Null and empty texts have none, and repeated
    rows the same ones. Loose spans that overlap strict ones are left out.
    """
    found = candidates(docs, keep)
    strict = lambda s: s["kind"].isin(list(STRICT))
    found = found.withColumn("sure", F.filter("spans", strict))
    spans = F.filter("spans", lambda s: strict(s) | (classifier.accepts(s) & ~F.exists("sure", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))))
    return found.select("row", F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))


def mask(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``; other columns are unchanged.

    Of spans that overlap the one that starts first stands for all.
    """
    found = personal_data(docs, classifier, docs.columns)
    empty = F.array().cast("array<struct<start: bigint, kind: string, end: bigint>>")
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"])))
    apart = F.aggregate(ordered, empty, lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] < F.element_at(done, -1)["end"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.element_at(done, -1)["kind"].alias("kind"),
            F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(s))))
    found = found.withColumn("spans", F.when(F.size("spans") > 0, apart))
    text = F.col("row.text")

    def piece(span: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("spans", k - 1)["end"]).otherwise(F.lit(0).cast("bigint"))
        return F.concat(F.substring(text, (before + 1).cast("int"), (span["start"] - before).cast("int")), F.lit("<"), F.upper(span["kind"]), F.lit(">"))

    rest = F.substring(text, (F.element_at("spans", -1)["end"] + 1).cast("int"), F.length(text))
    masked = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(F.transform("spans", piece), ""), rest))
    return found.select(*(masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
