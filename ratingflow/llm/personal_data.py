"""Personal data in texts, by weak supervision.

Patterns propose spans. Labelers then vote on each span, for or against, or abstain: its own format, a gazetteer
of known parts, and the words before it. No span has a true label. Expectation-maximisation over the counts of all
combinations of votes estimates how reliable each labeler is, and with that how likely a span is to be personal.
Those likelihoods train a logistic regression over the votes and the span's length, which makes the decision.

Only spans leave the texts, and the estimation sees one row for each combination of votes. Everything that
touches the data is a DataFrame expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_state_path
from .tables import constant_table

MARK = "\x01"  # set around spans; in the texts it is replaced beforehand
CONTEXT = 24  # characters before a span that the context labeler reads
LABELERS = ("format", "gazetteer", "context")


class Kind(NamedTuple):
    name: str
    pattern: str
    #: Conditions on ``span`` (the text), ``digits`` (its digits) and ``before`` (lower-cased). Format and gazetteer vote
    #: against where theirs fails; the context labeler then abstains.
    format: str
    gazetteer: str
    context: str
    #: Whether every span of the right format is reported, whatever the other labelers say.
    certain: bool = True


def _luhn(digits: str) -> str:
    """Whether a number of up to 19 digits passes the Luhn check, as a SQL condition."""
    padded = f"lpad({digits}, 20, '0')"
    digit = lambda i: f"cast(substr({padded}, {i}, 1) as int)"
    doubled = [f"2 * {digit(i)} - if({digit(i)} > 4, 9, 0)" for i in range(1, 20, 2)]
    return f"({' + '.join([*doubled, *(digit(i) for i in range(2, 21, 2))])}) % 10 = 0"


# A local part is tried once, from its start or where the last match ended, so a long word costs no more than its length.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", r"span rlike '(?i)\\.(com|org|net|edu|gov|int|info|biz|io|eu|[a-z]{2})$'",
         r"before rlike '(e-?mail|mailto|contact|write)\\W*(\\w+\\W+)?$'"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         "forall(split(span, '[.]'), x -> length(ltrim('0', x)) <= 3 and coalesce(try_cast(ltrim('0', x) as int), 0) <= 255)",
         r"not span rlike '^(0|127|255)[.]'", r"before rlike '(ip|address|host|server|from)\\W*$'"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+",
         f"length(digits) between 13 and 19 and {_luhn('digits')}",
         "digits rlike '^(4|5[1-5]|2[2-7]|3[47]|6)'",
         r"before rlike '(card|visa|amex|mastercard|credit|karte|tarjeta|carte)\\W*(\\w+\\W+)?$'"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         "length(digits) between 9 and 15",
         r"span rlike '^\\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])'",
         r"before rlike '(tel|phone|call|fax|mobile|cell)\\W*(\\w+\\W+)?$'"),
    Kind("login", r"""(?i)(?<![A-Za-z0-9_])(?:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}"?[A-Za-z0-9_/+-]{8,}+"?+""",
         "span rlike '[0-9]'", "span rlike '(?i)^(password|passwd|pwd|token|secret|api)'",
         r"before rlike '(login|user|account|key)\\W*(\\w+\\W+)?$'", False),
    Kind("local_phone", r"(?<![0-9+)(.-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
         "length(digits) = 10", "digits rlike '^[2-9][0-9]{2}[2-9]'",
         r"before rlike '(tel|phone|call|fax|mobile|cell)\\W*(\\w+\\W+)?$'", False),
    Kind("social_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         "not span rlike '^(000|666|9)|-00-|-0000$'", "not digits rlike '^(123456789|078051120)$'",
         r"before rlike '(ssn|social|security|insurance)\\W*(\\w+\\W+)?$'", False),
)


def estimate(patterns: list[dict], rounds: int = 50) -> list[float]:
    """How likely a span with each combination of votes is personal, by expectation-maximisation.

    ``patterns`` has a row for each combination: ``count`` and a vote of 1, 0 or -1 for each labeler. A labeler is
    described by how often it votes each way on personal spans and on others. At the start, the votes' majority decides.
    """
    likely = [1 / (1 + math.exp(-2 * sum(p[name] for name in LABELERS))) for p in patterns]
    total = sum(p["count"] for p in patterns)
    for _ in range(rounds):
        share = (sum(p["count"] * x for p, x in zip(patterns, likely)) + 1) / (total + 2)
        odds = [math.log(share / (1 - share))] * len(patterns)
        for name in LABELERS:
            for vote in (-1, 0, 1):
                rate = []
                for weights in (likely, [1 - x for x in likely]):
                    mass = sum(p["count"] * w for p, w in zip(patterns, weights))
                    rate.append((sum(p["count"] * w
                                     for p, w in zip(patterns, weights) if p[name] == vote) + 1) / (mass + 3))
                odds = [o + (p[name] == vote) * math.log(rate[0] / rate[1]) for o, p in zip(odds, patterns)]
        likely = [1 / (1 + math.exp(-min(max(o, -30), 30))) for o in odds]
    return likely


def _spans_in(text: Column, kind: Kind) -> Column:
    """The pattern's matches in a text: what lies before each, and the match."""
    marked = F.split(F.regexp_replace(text, kind.pattern, f"{MARK}$0{MARK}"), MARK, -1)
    return F.when(text.rlike(kind.pattern), F.transform(
        F.sequence(F.lit(1), F.size(marked) - 1, F.lit(2)),
        lambda i: F.struct(F.length(F.get(marked, i - 1)).alias("gap"), F.get(marked, i).alias("span"),
                           F.lower(F.substring(F.get(marked, i - 1), -CONTEXT, CONTEXT)).alias("before"))))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text", threshold: float = 0.5,
                       carried: tuple[str, ...] = ()) -> DataFrame:
    """(id, spans) and the ``carried`` columns for every row of ``docs``; spans are structs (place, kind, start, end, certain), in this order.

    ``place`` is the kind's place in ``KINDS``; start and end count characters, the end exclusive. A span is reported if
    its kind is certain and its format right, or if the classifier gives it at least ``threshold``. Spans of one
    kind don't overlap; those of two may. A null or empty text has none. Repeated rows and null ids are kept.
    """
    spark = docs.sparkSession
    folder = fresh_state_path(spark, "personal-data")
    clean = F.translate(F.coalesce(F.col(text), F.lit("")), MARK, "\x02")
    (docs.select(F.struct(id_column, *carried).alias("own"), clean.alias("clean"),
                 F.monotonically_increasing_id().alias("row"))
     .select("row", "own",
             *[_spans_in(F.col("clean"), kind).alias(f"kind_{i}") for i, kind in enumerate(KINDS)])
     .write.parquet(f"{folder}/matches"))
    rows = spark.read.parquet(f"{folder}/matches")

    def votes(condition: str) -> Column:
        out = F.lit(False)
        for i, kind in enumerate(KINDS):
            out = F.when(F.col("place") == i, F.expr(getattr(kind, condition))).otherwise(out)
        return F.coalesce(out, F.lit(False))

    own = [f"coalesce(transform(kind_{i}, (m, n) -> struct({i} place, n number, m match)), array())"
           for i in range(len(KINDS))]
    matches = F.expr(f"flatten(array({', '.join(own)}))")
    found = rows.select("row", F.explode(matches).alias("found")).select("row", "found.place", "found.number",
                                                                         "found.match")
    end = F.sum(F.col("gap") + F.length("span")).over(Window.partitionBy("row", "place").orderBy("number"))
    found = (found.select("row", "place", "number", "match.*").withColumn("end", end.cast("long"))
             .withColumn("start", F.col("end") - F.length("span"))
             .withColumn("digits", F.regexp_replace("span", "[^0-9]", "")))
    found = found.select(
        "row", "place", "start", "end", F.when(votes("format"), 1).otherwise(-1).alias("format"),
        F.when(votes("gazetteer"), 1).otherwise(-1).alias("gazetteer"),
                         F.when(votes("context"), 1).otherwise(0).alias("context"),
        F.least(F.length("span"), F.lit(64)).alias("length"))
    found.write.parquet(f"{folder}/spans")
    found = spark.read.parquet(f"{folder}/spans")

    features = [*LABELERS, "length"]
    counted = [r.asDict() for r in found.groupBy(*features).agg(F.count("*").alias("count"))
               .orderBy(*features).collect()]
    certain = F.col("place").isin([i for i, kind in enumerate(KINDS)
                                   if kind.certain]) & (F.col("format") == 1)
    if counted:
        likely = estimate(counted)
        labelled = constant_table(
            spark, [{f: p[f] for f in features} | {"label": label, "weight": p["count"] * weight}
                    for p, x in zip(counted, likely) for label, weight in ((1.0, x), (0.0, 1 - x))],
            ", ".join(f"`{f}` double" for f in features) + ", label double, weight double")
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        classifier = LogisticRegression(weightCol="weight", regParam=1e-3,
                                        maxIter=50).fit(assembler.transform(labelled))
        weights, intercept = classifier.coefficients.toArray().tolist(), float(classifier.intercept)
        logit = sum((F.col(f) * w for f, w in zip(features, weights)), F.lit(intercept))
        found = found.where(certain | (1 / (1 + F.exp(-logit)) >= threshold) & (F.col("format") == 1))
    spans = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), F.col("place") + 1).alias("kind"),
                                                                          "start", "end",
                                                                          certain.alias("certain"))))
                                     .alias("spans"))
    return rows.select("row", "own").join(spans, "row",
                                          "left").select("own.*", F.expr("coalesce(spans, array())")
                                                         .alias("spans"))


def redact(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the kind in brackets in place of each span, as in ``write to [EMAIL]``.

    Spans that overlap become one, under the name of the first. All columns, rows and their null values stay.
    """
    # spans come back by their text: ids may be null or repeated, and equal texts have equal spans
    keys = {"_text_1": F.xxhash64(text), "_text_2": F.xxhash64(F.lit(1), text)}
    keyed = docs.withColumns(keys)
    found = (find_personal_data(keyed, id_column, text, carried=tuple(keys)).where(F.size("spans") > 0)
             .groupBy(*keys).agg(F.first("spans").alias("_spans")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def add(done: Column, span: Column) -> Column:
        between = F.substring(text, (done.at + 1).cast("int"), (span.start - done.at).cast("int"))
        return F.struct(F.when(span.start < done.at, done.text)
                        .otherwise(F.concat(done.text, between, F.lit("["), F.upper(span.kind), F.lit("]")))
                        .alias("text"),
                        F.greatest(done.at, span.end).alias("at"))

    by_start = F.array_sort("_spans", lambda a, b: F.when(a.start != b.start, F.signum(a.start - b.start))
                            .otherwise(F.signum(b.end - a.end)).cast("int"))
    redacted = F.aggregate(by_start, start, add,
                           lambda done: F.concat(done.text, F.substring(text, (done.at + 1).cast("int"),
                                                                        2**31 - 1)))
    return keyed.join(found, list(keys),
                      "left").withColumn(text, F.coalesce(redacted, F.col(text))).select(docs.columns)
