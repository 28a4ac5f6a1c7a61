"""Personal data by patterns of form, extended by bootstrapped contextual extraction.

Identifiers of known form are seeds.  The words before them are lexical patterns;
patterns and identifiers score each other in turn, and identifiers of unknown form that
follow a trusted pattern are found too.  Built from DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import scratch_dir

# Possessive repeats need no stack, and matches begin only where a run of characters does, so that long runs take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
#: A run of 14 digits or more; shorter ones are no card numbers.
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "context")
#: What may be an identifier of unknown form: a word of six characters or more with four digits.
UNKNOWN = r"(?<!\S)(?=\S{6,64}(?!\S))(?:[^\s0-9]*[0-9]){4}\S*"
#: Characters before an identifier in which its pattern is looked for.
REACH = 40
ROUNDS = 3
SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"
BLOCK = 256
#: Different identifiers, known or found in the round before, that a pattern must precede, and the score that makes one trusted.
SUPPORT, TRUST = 5, 0.9


def _none() -> Column:
    return F.array().cast(SPANS)


def spans(text: Column, pattern: str, kind: int) -> Column:
    """Matches of a pattern, leftmost first: structs of start, kind, end (code points) and value."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda m, b: F.struct(m.alias("m"), F.char_length(b).alias("b")))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["b"]
        end = begin + F.char_length(pair["m"])
        one = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["m"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans"))

    def located(pairs: Column, lengths: Column) -> Column:
        total = lambda i: F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda n, x: n + x)
        start = lambda i: F.struct(total(i).alias("at"), _none().alias("spans"))
        block = lambda i: F.aggregate(F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK)), start(i), add, lambda s: s["spans"])
        return F.flatten(F.transform(_blocks(pairs), block))

    length = lambda pairs, i: F.aggregate(F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK)), F.lit(0), lambda n, p: n + p["b"] + F.char_length(p["m"]))
    return _with(pairs, lambda p: _with(F.transform(_blocks(p), lambda i: length(p, i)), lambda lengths: located(p, lengths)))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _blocks(items: Column) -> Column:
    """Numbers of an array's blocks: adding up within blocks keeps texts with very many matches from taking quadratic time."""
    return F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    numbers = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(F.filter(doubled, lambda d: d.isNotNull()), F.lit(0), lambda s, d: s + d) % 10 == 0


def known_spans(text: Column) -> Column:
    """Email addresses, IP addresses, card and phone numbers of a text, by start and kind."""
    octets = lambda s: F.forall(F.split(s["value"], r"\."), lambda p: F.char_length(F.ltrim(p, F.lit("0"))).between(0, 3) & (p.cast("long") <= 255))
    length = lambda s: F.char_length(_digits(s["value"]))
    found = [
        F.when(text.contains("@"), spans(text, EMAIL, 0)).otherwise(_none()),
        F.filter(spans(text, ADDRESS, 1), octets),
        F.filter(spans(text, CARD, 2), lambda s: length(s).between(14, 19) & _passes_luhn(s["value"])),
        F.when(text.contains("+"), F.filter(spans(text, PHONE, 3), lambda s: length(s).between(10, 15))).otherwise(_none()),
    ]
    has_digits = text.rlike("[0-9@]")
    return F.when(has_digits, F.array_sort(F.concat(*found))).otherwise(_none())


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, known, added): identifiers of known form, and those that trusted patterns reveal.

    Spans are structs of start, kind (place in ``KINDS``), end and value, by start and
    kind.  Null texts are empty; every row is kept, also without an id or repeated.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    # Found once: later steps read the spans, not the texts.
    rows = documents.select("doc_id", text.alias("text")).withColumn("known", known_spans(F.col("text")))
    unknown = F.filter(spans(F.col("text"), UNKNOWN, 4), lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    rows = rows.withColumn("unknown", F.when(F.col("text").rlike("[0-9]"), unknown))

    def with_pattern(s: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(s["start"] - REACH + 1, F.lit(1)), F.least(s["start"], F.lit(REACH)))
        return F.struct(s.alias("span"), F.lower(F.regexp_extract(before, r"(\S+)\s*$", 1)).alias("pattern"))

    rows = rows.select("doc_id", F.xxhash64("text").alias("code"), "known", F.transform(F.concat("known", F.coalesce("unknown", _none())), with_pattern).alias("seen"))
    folder = scratch_dir(spark, "personal-data")
    rows.write.parquet(f"{folder}/spans")
    rows = spark.read.parquet(f"{folder}/spans")

    seen = rows.select("doc_id", "code", F.explode("seen").alias("s")).select("doc_id", "code", "s.span", "s.pattern").where("pattern != ''")
    edges = seen.groupBy("pattern", F.col("span.value").alias("value")).agg((F.min("span.kind") < 4).cast("double").alias("seed"))
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count_if(F.col("score") >= TRUST).alias("support"))
        trusted = patterns.where((F.col("support") >= SUPPORT) & (F.col("trust") >= TRUST)).select("pattern", "trust")
        values = edges.join(trusted, "pattern").groupBy("value").agg(F.max("trust").alias("best"))
        scored = edges.join(values, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("best", F.lit(0.0)))).drop("best")
    added = seen.where("span.kind = 4").join(trusted.select("pattern"), "pattern", "left_semi")
    added = added.groupBy(F.col("doc_id").alias("owner"), F.col("code").alias("owner_code")).agg(F.array_sort(F.collect_set("span")).alias("added"))
    same = F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("code") == F.col("owner_code"))
    return rows.join(added, same, "left").select("doc_id", "known", F.coalesce("added", _none()).alias("added"))
