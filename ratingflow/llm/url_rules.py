"""URL filtering by pattern rules that are indexed by their rarest word.

A rule's pattern has plain text, ``*`` for anything, ``^`` for a separator or the end, and may begin with
``||`` for the start of a host or of any of its parent domains. Words that a pattern holds whole also stand
whole in every address that it fits. Each rule is filed under the one that is rarest among the given
addresses, and an address is tested only against the rules filed under its own words.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import constant_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATOR = "[^A-Za-z0-9_.%-]"


class UrlRule(NamedTuple):
    pattern: str
    verdict: str  # allow or block
    #: Rules of a higher level overrule the others. Within a level the longest pattern wins, then the first by name.
    level: int = 0


#: Pages that hold forms, listings or files, and no text of their own.
PAGE_RULES = (
    UrlRule("/login^", "block"), UrlRule("/signup^", "block"), UrlRule("/cart^", "block"),
              UrlRule("/checkout^", "block"),
    UrlRule("/search?", "block"), UrlRule("/wp-admin/", "block"), UrlRule("/cgi-bin/", "block"),
              UrlRule("/feed^", "block"),
    UrlRule("||ads.*^", "block"), UrlRule("||doubleclick.net^", "block"),
)


def expression(pattern: str) -> str:
    """The regular expression of a pattern, for an address without its scheme."""
    start = ""
    if pattern.startswith("||"):
        start, pattern = "^(?:[^/?#]*\\.)?", pattern[2:]
    special = {"*": ".*", "^": f"(?:{SEPARATOR}|$)"}
    return "(?s)" + start + "".join(special.get(c) or re.sub(r"([^A-Za-z0-9])", r"\\\1", c) for c in pattern)


def whole_words(pattern: str) -> list[str]:
    """The words that stand whole, between separators, in every address that the pattern fits."""
    body = pattern.removeprefix("||")
    words = []
    for m in re.finditer("[A-Za-z0-9]+", body):
        before, after = body[m.start() - 1:m.start()], body[m.end():m.end() + 1]
        if before not in ("*", "") and after not in ("*", "") or pattern != body and not m.start() and after not in ("*", ""):
            words.append(m[0].lower())
    return words


def judge_urls(pages: DataFrame, rules: list[UrlRule] | tuple[UrlRule, ...], id_column: str = "page_id",
               url: str = "url",
               default: str = "allow") -> DataFrame:
    """(id, host, path, pattern, verdict) for every row of ``pages``.

    The host stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased, and the path
    from there up to ``?``, ``#`` or the end. A null address, or one without ``://``, has neither, and no rule
    fits it. Without a fitting rule the pattern is null and the verdict ``default``. Repeated rows and null ids are kept.
    """
    spark = pages.sparkSession
    part = lambda group: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$", group),
                                    F.lit(""))
    parts = pages.select(F.col(id_column).alias("id"), F.translate(part(1), UPPER, LOWER).alias("host"),
                         part(2).alias("path"),
                         part(3).alias("more"), F.monotonically_increasing_id().alias("row"))
    address = F.concat("host", "path", "more")
    # the empty word is in every address, for rules without a whole word
    words = F.array_union(F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+"), F.array(F.lit("")))
    used = sorted({w for rule in rules for w in whole_words(rule.pattern)})
    counts = {}
    if used:
        held = parts.select(F.explode(F.array_intersect(words, F.array(*map(F.lit, used)))).alias("word"))
        counts = {r.word: r["count"]
                  for r in held.groupBy("word").count().collect()}  # a row for each word of the rules
    filed = [{"word": min(whole_words(r.pattern), key=lambda w: (counts.get(w, 0), w), default=""),
              "expression": expression(r.pattern),
              "level": r.level, "size": len(r.pattern), "pattern": r.pattern, "verdict": r.verdict}
             for r in rules]
    index = constant_table(spark, filed,
                           "word string, expression string, level int, size int, pattern string, verdict string")
    fits = F.when((F.col("address") != "") & F.expr("address rlike expression"),
                  F.struct(F.col("level"), F.col("size"), F.col("pattern"), F.col("verdict")))
    # all words of a row are in one task, so partial aggregation leaves one row for each address
    return (parts.select("row", "id", "host", "path", address.alias("address"),
                         F.explode(words).alias("word"))
            .join(index, "word", "left").groupBy("row", "id", "host", "path").agg(F.max(fits).alias("best"))
            .select(F.col("id").alias(id_column), "host", "path", "best.pattern",
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
