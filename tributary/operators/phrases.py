"""Sentiment with a lexicon that also holds phrases.

Phrases are kept as a prefix tree in a table: one row per step from a
beginning to the next longer one. Texts walk down the tree by joins, a word per
round, so only places that still agree with a phrase go on to the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import words
from tributary.operators.ordering import running_before
from tributary.operators.text import line_chunk
from tributary.session import checkpoint_root

#: Words before a phrase that turn its polarity round.
NEGATIONS = ("no", "not")


def with_negations(lexicon: DataFrame) -> DataFrame:
    """The lexicon's phrases, each also with a negation before it and the opposite polarity."""
    plain = lexicon.where(F.col("polarity").isin(1, -1) & (F.size(words(F.col("word"))) > 0)).select("word", "polarity")
    turned = (plain.select(F.explode(F.array(*map(F.lit, NEGATIONS))).alias("negation"), "word", "polarity")
              .select(F.concat_ws(" ", "negation", "word"), -F.col("polarity")))
    return plain.unionAll(turned)


def phrase_tree(phrases: DataFrame) -> DataFrame:
    """One row per beginning of a phrase: its words, how many, and the polarity if it is a whole phrase.

    A phrase listed with both polarities is positive.
    """
    split = phrases.select(words(F.col("word")).alias("w"), "polarity").where(F.size("w") > 0)
    steps = split.select(F.explode(F.sequence(F.lit(1), F.size("w"))).alias("size"), "w", "polarity")
    whole = F.when(F.col("size") == F.size("w"), F.col("polarity"))
    return steps.groupBy(F.slice("w", F.lit(1), F.col("size")).alias("path"), "size").agg(F.max(whole).alias("polarity"))


def numbered_words(lines: DataFrame, source: str = "source", order: str = "line_no", text: str = "line") -> DataFrame:
    """Every word of each file with its place, from 0."""
    counted = running_before(lines, [source], line_chunk(order), [order], F.size(words(F.col(text))).cast("long"))
    return counted.select(source, "before", F.posexplode(words(F.col(text))).alias("_at", "word")).select(
        source, (F.col("before") + F.col("_at")).alias("place"), "word")


def phrase_matches(tokens: DataFrame, tree: DataFrame, source: str = "source") -> DataFrame:
    """The longest phrase at each place where one starts: ``source``, ``place``, ``size``, ``polarity`` and ``overlaps``.

    ``overlaps`` is false for a single word that no longer match covers.
    Words that no phrase has are left out first. The others are distributed by
    their place once, and every round reads them from there.
    """
    checkpoint_root(tokens.sparkSession)
    tree = tree.checkpoint()
    longest = tree.agg(F.max("size")).first()[0] or 0
    step = lambda n: tree.where(F.col("size") == n).select("path", F.element_at("path", -1).alias("word"), "polarity",
                                                           F.slice("path", 1, n - 1).alias("begun") if n > 1 else F.lit(None).alias("begun"))
    known = tokens.join(tree.select(F.element_at("path", -1).alias("word")).distinct(), "word", "left_semi").repartition(source, "place")
    found, open_ways = [], None
    for size in range(1, longest + 1):
        if size == 1:
            ways = known.join(step(1).drop("begun"), "word").select(source, "place", "path", "polarity")
        else:
            following = known.select(source, F.col("place").alias("next"), "word")
            goes_on = open_ways.join(step(size).select(F.col("begun").alias("path")).distinct(), "path", "left_semi")
            ways = (goes_on.select(source, "place", (F.col("place") + (size - 1)).alias("next"), F.col("path").alias("begun")).join(following, [source, "next"])
                    .join(step(size), ["begun", "word"]).select(source, "place", "path", "polarity"))
        open_ways = ways
        # One row for each word of a match; the first one has the match.
        covered = ways.where(F.col("polarity").isNotNull()).select(source, "place", "polarity", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_at"))
        match = F.when(F.col("_at") == 0, F.struct(F.lit(size).alias("size"), "polarity"))
        found.append(covered.select(source, (F.col("place") + F.col("_at")).alias("place"), match.alias("m"), F.lit(size > 1).alias("overlaps")))
    if not found:
        return tokens.select(source, "place", F.lit(0).alias("size"), F.lit(0).alias("polarity"), F.lit(False).alias("overlaps")).limit(0)
    every = found[0]
    for matches in found[1:]:
        every = every.unionAll(matches)
    return (every.groupBy(source, "place").agg(F.max("m").alias("m"), F.max("overlaps").alias("overlaps"))
            .where(F.col("m").isNotNull()).select(source, "place", "m.size", "m.polarity", "overlaps"))


def read_in_order(matches: DataFrame, source: str = "source", block: int = 1 << 16) -> DataFrame:
    """The matches that count when a text is read on after each: those that no counted match before them covers.

    Single words that no longer match covers count as they are. Only matches
    that overlap need reading in order. They form short chains, each decided on
    its own, so the parts of a long file are read side by side.
    """
    alone = matches.where("NOT overlaps").select(source, (F.col("polarity") > 0).cast("long"), (F.col("polarity") < 0).cast("long"))
    end = F.col("place") + F.col("size")
    reached = running_before(matches.where("overlaps"), [source], F.expr(f"place div {block}"), ["place"], end, "max", "reached")
    opens = F.when(F.col("reached").isNull() | (F.col("reached") <= F.col("place")), F.col("place"))
    chains = running_before(reached, [source], F.expr(f"place div {block}"), ["place"], opens, "max", "earlier")
    chains = chains.withColumn("chain", F.coalesce(opens, "earlier"))
    read = lambda kept, m: F.when(m["place"] >= kept["until"], F.struct(
        (m["place"] + m["size"]).alias("until"), (kept["positive"] + (m["polarity"] > 0).cast("long")).alias("positive"),
        (kept["negative"] + (m["polarity"] < 0).cast("long")).alias("negative"))).otherwise(kept)
    nothing = F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("positive"), F.lit(0).cast("long").alias("negative"))
    lists = chains.groupBy(source, "chain").agg(F.sort_array(F.collect_list(F.struct("place", "size", "polarity"))).alias("all"))
    return lists.select(source, F.aggregate("all", nothing, read).alias("read")).select(source, "read.positive", "read.negative").unionAll(alone)


def phrase_sentiment(lines: DataFrame, phrases: DataFrame, source: str = "source") -> DataFrame:
    """Positive and negative phrases of each file and their difference.

    Each file is read from its first word on; where phrases start, the longest
    counts, and reading goes on after it. A phrase may span lines.
    """
    counted = read_in_order(phrase_matches(numbered_words(lines), phrase_tree(phrases)))
    sums = counted.groupBy(source).agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (lines.select(source).distinct().join(sums, source, "left").select(source, zero("positive"), zero("negative"))
            .withColumn("sentiment", F.col("positive") - F.col("negative")))
