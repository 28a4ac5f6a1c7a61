"""Document fingerprints by SpotSigs: chains of content words that follow common words.

Common words stand evenly in prose and seldom in menus or tables, so the content words
right after them mark the places where texts are compared.  Everything here is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from have in is it not of on or that the this to was were with
das dem den der des die ein eine für im in ist mit nicht sich und von zu
à au aux avec ce dans de des du en est et la le les ne par pas pour qui sur un une
al con de del el en es la las lo los no para por que se su un una y
""".split()
CHAIN = 3
#: Spaces and punctuation of Latin scripts, and Unicode's general and ideographic punctuation, in lower-cased text.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F\u3000-\u303F]++"


def _anchor_pattern(anchors: list[str]) -> str:
    """Any anchor between spaces; alternatives branch by first letter."""
    by_letter = {word[0]: [w[1:] for w in dict.fromkeys(anchors) if w[0] == word[0]] for word in sorted(anchors)}
    words = "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in by_letter.items())
    return f" (?:{words})(?= )"


def signatures(text: Column, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """Sorted distinct signatures (32-bit hashes) of a text: one for each anchor followed by content words.

    A signature is the next content words, ``chain`` at most, up to the next anchor; case,
    punctuation and spacing don't matter.  In a text without anchors each word is one; a
    null or empty text has none.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), SEPARATORS, " "), F.lit(" "))
    spots = F.split(plain, _anchor_pattern(anchors))
    chains = F.transform(F.slice(spots, F.lit(2), F.size(spots)), lambda s: F.rtrim(F.substring_index(s, " ", chain + 1)))
    codes = F.transform(F.filter(chains, lambda s: s != ""), lambda s: F.hash(s))
    words = F.transform(F.split(F.trim(plain), " "), lambda s: F.hash(s))
    found = F.when(F.size(spots) > 1, codes).otherwise(words)
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<int>")).otherwise(F.array_sort(F.array_distinct(found)))


def likeness(one: Column, two: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without a comparison if sizes alone keep it under ``least``.

    Two empty sets are alike.
    """
    n, m = F.size(one), F.size(two)
    common = F.size(F.array_intersect(one, two))
    possible = (F.least(n, m) > 0) & (F.least(n, m) >= least * F.greatest(n, m))
    return F.when((n == 0) & (m == 0), 1.0).when(possible, common / (n + m - common)).otherwise(0.0)


def similar_pairs(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of different fingerprints that are alike, by their smallest doc_id.

    Sets meet only within neighbouring length partitions and through one of their first
    signatures, ordered from the rarest; each pair is compared once.  Documents with
    equal fingerprints stand for each other; texts without signatures are in no pair.
    """
    sets = documents.select("doc_id", signatures(F.col("text")).alias("spots")).where(F.size("spots") > 0)
    sets = sets.groupBy("spots").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("n", F.size("spots"))
    spots = sets.select("doc_id", "n", F.explode("spots").alias("spot"))
    often = spots.groupBy("spot").agg(F.count("*").alias("often"))
    ordered = spots.join(often, "spot").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("often", "spot"))).alias("order"))
    prefix = ordered.select("doc_id", "n", F.explode(F.slice("order", F.lit(1), F.col("n") - F.ceil(least * F.col("n")).cast("int") + 1)).alias("first"))
    prefix = prefix.where("first.often > 1").select("doc_id", "n", "first.spot", F.floor(F.log(F.col("n")) / -F.log(F.lit(least))).alias("part"))
    # A set reaches its own length partition and the next longer one.
    longer = prefix.withColumn("part", F.explode(F.array("part", F.col("part") - 1))).select("spot", "part", F.col("doc_id").alias("b"), F.col("n").alias("m"))
    pairs = prefix.withColumnRenamed("doc_id", "a").join(longer, ["spot", "part"])
    pairs = pairs.where("(n < m or n = m and a < b) and n >= " + f"{least} * m").select("a", "b").distinct()
    one, two = (sets.select(F.col("doc_id").alias(k), F.col("spots").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    found = pairs.join(one, "a").join(two, "b").withColumn("likeness", likeness(F.col("x"), F.col("y"), least))
    return found.where(F.col("likeness") >= least).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness")
