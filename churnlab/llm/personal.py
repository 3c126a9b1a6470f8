"""Find personal data by weak supervision, with Spark SQL functions only.

Fixed formats find e-mail addresses, IP addresses, payment cards and phone numbers; these always
count. Looser patterns propose further spans: other numbers, and addresses spelled out. Labelers
vote on every span, for or against personal data, or not at all: the exact format, a check of
its digits, a gazetteer of country codes, card issuers and address endings, and the words before
it. Expectation-maximisation estimates how reliable each labeler is, from how often they agree;
it runs over the vote patterns, of which there are at most 3 to the number of labelers. The
resulting probabilities train the final classifier, a naive Bayes model over the shape of a span,
which decides about the proposed spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.stored import stored
from churnlab.llm.words import whole_text

KINDS = ("email", "ip", "card", "phone", "identifier")

#: Java patterns. A search starts at the front of a run of characters or where the last match
#: ended, and runs are taken whole (++), so time stays linear on texts made of one long run.
_LOCAL = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "identifier": r"(?<![A-Za-z0-9+.@-])(?:[0-9]{2,6}(?:[\x20./-][0-9]{2,6}){1,5}+"
                  r"|[A-Za-z0-9._-]{1,64}+\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9.-]{1,64}+"
                  r"|[0-9]{7,18}+)(?![A-Za-z0-9@])",
}
#: A cheap test that a text can hold the kind at all.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}

#: Words before personal data, and before other numbers, in English, German, French and Spanish.
_FOR = ("mail|phone|tel|call|contact|mobile|card|account|address|ssn|passport|born|kontakt|anruf|"
        "karte|konto|carte|compte|naissance|correo|llamar|tarjeta|cuenta|nacimiento")
_AGAINST = ("version|page|isbn|order|invoice|number of|total|price|seite|preis|prix|precio|"
            "password|token|secret|key")
#: Common endings of mail domains, first digits of card numbers, and country calling codes.
_ENDINGS = r"\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$"
_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|6)"
_CALLING = r"^\+(?:1|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"

_SPAN = "struct<start:int,kind:int,end:int,value:string,before:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def add(total, place):
        digit = F.substring(digits, F.char_length(digits) - place + 1, F.lit(1)).cast("int")
        double = F.when(place % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.char_length(_digits(value))
    if kind == "ip":
        def small(part):
            part = F.regexp_replace(part, "^0+(?=[0-9])", "")
            return (F.char_length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255)
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return size.between(14, 19) & F.when(size.between(14, 19), _luhn(_digits(value)))
    if kind == "phone":
        return size.between(10, 15)
    return F.lit(True)


def _spans(kind: str, text: Column) -> Column:
    """The matches of a kind that pass its check, with their places and the text before."""
    number, pattern = KINDS.index(kind), F.lit(_PATTERNS[kind])
    parts = F.arrays_zip(F.split(text, _PATTERNS[kind], -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def add(done, part):
        begin = done["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                        part["value"].alias("value"),
                        F.lower(F.right(part["gap"], F.lit(30))).alias("before")).cast(_SPAN)
        passed = part["value"].isNotNull() & _valid(kind, part["value"])
        return F.struct(end.alias("at"), F.when(passed, F.array_append(done["found"], span))
                        .otherwise(done["found"]).alias("found"))

    found = F.aggregate(parts, start, add, lambda done: done["found"])
    maybe = F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else text.rlike("[0-9]|[(\\[][aA][tT]")
    return F.when(maybe, found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes(span: Column) -> Column:
    """One vote per labeler: 1 for personal data, -1 against, 0 none."""
    value, kind, digits = span["value"], span["kind"], _digits(span["value"])
    size = F.char_length(digits)
    known = (value.rlike(_ENDINGS) | value.rlike(_CALLING) | (size.between(14, 19) & digits.rlike(_ISSUERS)))
    return F.array(
        _vote(kind < KINDS.index("identifier"), F.lit(False)),
        _vote(F.when(size.between(14, 19), _luhn(digits)).otherwise(value.contains("@") | size.between(10, 12)),
              size.between(1, 8)),
        _vote(known, (kind == KINDS.index("identifier")) & ~known),
        _vote(span["before"].rlike(_FOR), span["before"].rlike(_AGAINST)))


def _shape(span: Column) -> Column:
    """Features of a span for the final classifier."""
    value = span["value"]
    return F.array(
        F.concat(F.lit("digits "), F.least(F.char_length(_digits(value)), F.lit(20)).cast("string")),
        F.concat(F.lit("letters "), value.rlike("[A-Za-z]").cast("string")),
        F.concat(F.lit("marks "), F.substring(F.regexp_replace(value, "[A-Za-z0-9]", ""), 1, 3)),
        F.concat(F.lit("cue "), span["before"].rlike(_FOR).cast("string")),
        F.concat(F.lit("other cue "), span["before"].rlike(_AGAINST).cast("string")))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50
                  ) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    ``patterns`` are vote patterns with their counts. Labelers are taken as independent given
    the truth; the start is their majority.
    """
    chance = {votes: 1 / (1 + math.exp(-2.0 * sum(votes))) for votes, _ in patterns}
    for _ in range(rounds):
        weight = {truth: 1.0 + sum(n * (chance[v] if truth else 1 - chance[v]) for v, n in patterns)
                  for truth in (0, 1)}
        said: dict[tuple[int, int, int], float] = {}
        for votes, n in patterns:
            for labeler, vote in enumerate(votes):
                for truth in (0, 1):
                    key = (labeler, vote, truth)
                    said[key] = said.get(key, 0.5) + n * (chance[votes] if truth else 1 - chance[votes])
        for votes in chance:
            score = math.log(weight[1] / weight[0])
            for labeler, vote in enumerate(votes):
                score += math.log(said[labeler, vote, 1] / (weight[1] + 1.5)
                                  / (said[labeler, vote, 0] / (weight[0] + 1.5)))
            chance[votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, score))))
    return chance


def find_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """Personal data in every whole text.

    Returns a row per row of ``docs``: doc_id and spans, an array of (start, end, kind, value)
    in order, in code points, the end exclusive. Kinds are email, ip, card and phone, found by
    format, and identifier for other spans that the classifier gives a probability of at least
    ``least``. NULL texts count as empty, and empty texts have no spans.
    """
    text = whole_text()
    base = F.concat(*[_spans(kind, text) for kind in KINDS[:-1]])
    found = stored(docs.select("doc_id", base.alias("base"), _spans("identifier", text).alias("more")),
                   "personal_spans")

    def apart(span):
        return ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    found = found.withColumn("more", F.filter("more", apart))
    spans = found.select(F.explode(F.concat("base", "more")).alias("s"))
    voted = stored(spans.select(_votes(F.col("s")).alias("votes"), _shape(F.col("s")).alias("shape"))
                   .groupBy("votes", "shape").agg(F.count("*").alias("n")), "personal_votes")
    patterns = [(tuple(r.votes), r.n) for r in voted.groupBy("votes").agg(F.sum("n").alias("n")).collect()]
    chance = reliabilities(patterns)

    kept = F.transform("base", lambda s: s)
    if chance:
        soft = _lookup({",".join(map(str, v)): p for v, p in chance.items()})
        votes = F.array_join(F.transform("votes", lambda v: v.cast("string")), ",")
        learned = (voted.withColumn("p", F.element_at(soft, votes))
                   .select("n", "p", F.explode("shape").alias("feature")).groupBy("feature")
                   .agg(F.sum(F.col("n") * F.col("p")).alias("yes"),
                        F.sum(F.col("n") * (1 - F.col("p"))).alias("no")).collect())
        total = [1.0 + sum(n * (p if truth else 1 - p) for v, n in patterns for p in [chance[v]])
                 for truth in (0, 1)]
        weights = _lookup({r.feature: math.log((r.yes + 0.5) / (total[1] + 1) / ((r.no + 0.5) / (total[0] + 1)))
                           for r in learned})
        prior, limit = math.log(total[1] / total[0]), math.log(least / (1 - least))

        def personal(span):
            return F.aggregate(_shape(span), F.lit(prior), lambda sum_, feature: sum_ + F.coalesce(
                F.element_at(weights, feature), F.lit(0.0))) >= limit

        kept = F.concat("base", F.filter("more", personal))
    named = F.array(*[F.lit(k) for k in KINDS])
    return found.select("doc_id", F.transform(F.array_sort(kept), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(named, s["kind"] + 1).alias("kind"), s["value"].alias("value"))).alias("spans"))


def _lookup(values: dict[str, float]) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(k) for k in values]),
                             F.array(*[F.lit(float(v)) for v in values.values()]))
