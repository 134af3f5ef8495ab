"""Find personal data: first by patterns, then by the contexts that those finds share.

Patterns find e-mail addresses, IP addresses, card and phone numbers. These are
the seeds. Every other token that could be an identifier, or part of one that is
written with spaces, is joined with its neighbours and linked to the words before
them, their context. Scores then pass back and forth between contexts and
tokens: a context is as trustworthy as the tokens seen in it, a token as its
best context. Tokens in trusted contexts are reported although no pattern fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tributary.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
#: Leftmost matches without overlap. Possessive repeats and the tests of the
#: character before a match keep the time in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "token": r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+",
}
#: Characters before a token that its context is taken from.
_CONTEXT_CHARS = 80
_STRETCH = 1024


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       rounds: int = 3, trust: float = 0.8) -> DataFrame:
    """The personal data in each text, one row per input row.

    Returns ``id_column``, ``base`` and ``spans``, arrays of ``start``,
    ``rank`` (position in ``KINDS``), ``kind`` and ``end``, in this order.
    Positions count code points, ends are exclusive. ``base`` holds what the
    patterns find, ``spans`` also what contexts add. Null and empty texts have
    no spans. Repeated rows get the same result each but count once as evidence.

    A context is trusted from a score of ``trust``: known identifiers among the
    distinct tokens seen in it, plus one in the divisor, so that at least
    ``trust / (1 - trust)`` known ones are needed.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.col(text_column).cast("string")
    found = _matches(docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))).checkpoint()
    base = found.where("kind <> 'token'").where(_valid()).select("id", "text_key", "kind", "start", "end")
    tokens = found.where("kind = 'token'")
    more = _from_contexts(tokens, base, rounds, trust)
    place = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("rank"), "kind", "end")
    spans = (base.withColumn("base", F.lit(True)).union(more.withColumn("base", F.lit(False))).groupBy("id", "text_key")
             .agg(F.sort_array(F.collect_list(F.when(F.col("base"), place))).alias("base"), F.sort_array(F.collect_list(place)).alias("spans")))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key")).alias("d")
    none = F.array().cast(spans.schema["spans"].dataType)
    return (rows.join(spans.alias("s"), F.expr("d.id <=> s.id AND d.text_key = s.text_key"), "left")
            .select(F.col("d.id").alias(id_column), F.coalesce("s.base", none).alias("base"), F.coalesce("s.spans", none).alias("spans")))


def _matches(texts: DataFrame) -> DataFrame:
    """Matches of all patterns: ``id``, ``text_key``, ``kind``, ``value``, ``context``, ``follows``, ``start``, ``end``.

    Splitting a text at its matches gives what lies between them, and so their positions.
    ``follows`` tells whether only spaces or tabs part a match from the one before.
    """
    pairs = []
    for kind, pattern in PATTERNS.items():
        between = F.transform(F.split("text", pattern), lambda gap: F.struct(F.length(gap).alias("chars"), F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before")))
        pairs.append(F.struct(F.lit(kind).alias("kind"), F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value"), between.alias("gap")).alias("found")))
    rows = (texts.where(F.col("text").rlike("[0-9@]")).select("id", "text_key", F.explode(F.array(*pairs)).alias("all"))
            .select("id", "text_key", "all.kind", F.posexplode("all.found").alias("n", "found")).where("found.value IS NOT NULL")
            .select("id", "text_key", "kind", "n", "found.value", F.col("found.gap.chars").alias("gap"), F.col("found.gap.before").alias("before")))
    once = rows.dropDuplicates(["id", "text_key", "kind", "n"])
    in_order = Window.partitionBy("id", "text_key", "kind").orderBy("n")
    # Each match is a word at least, so two of them and what lies between always hold the last two words.
    piece = F.right(F.concat("before", "value"), F.lit(_CONTEXT_CHARS))
    earlier = F.concat(F.lag(piece, 2, "").over(in_order), F.lag(piece, 1, "").over(in_order), F.col("before"))
    placed = (once.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("earlier", F.when(F.col("kind") == "token", F.right(earlier, F.lit(_CONTEXT_CHARS)))))
    follows = (F.col("n") > 0) & (F.col("gap") <= _CONTEXT_CHARS) & F.col("before").rlike(r"^[\x20\x09]+$")
    return placed.select("id", "text_key", "kind", "value", _context(F.col("earlier")).alias("context"), follows.alias("follows"),
                         (F.col("end") - F.length("value")).alias("start"), "end")


def _context(before: Column) -> Column:
    """The last two words before a token, in lower case and with digits as 0; null if there are fewer."""
    words = F.regexp_extract(before, r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++[\x20\x09-\x0D]++[^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$", 1)
    return F.nullif(F.regexp_replace(F.regexp_replace(F.lower(words), "[0-9]", "0"), r"[\x20\x09-\x0D]+", " "), F.lit(""))


def _valid() -> Column:
    """Whether a pattern's match holds up: address parts up to 255, and the digits that numbers need."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    count = F.length(digits)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0
    return (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", F.col("value").rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(F.col("kind") == "phone", count.between(9, 15)).when(count.between(12, 19), luhn).otherwise(False))


def _from_contexts(tokens: DataFrame, base: DataFrame, rounds: int, trust: float) -> DataFrame:
    """Spans of tokens that no pattern finds but that stand in trusted contexts."""
    # Matches are compared within stretches of a text only, so that long lists of them take time in proportion.
    stretch = F.explode(F.expr(f"sequence(start div {_STRETCH}, (end - 1) div {_STRETCH})"))
    t, b = tokens.withColumn("stretch", stretch).alias("t"), base.withColumn("stretch", stretch).alias("b")
    overlap = F.expr("t.id <=> b.id AND t.text_key = b.text_key AND t.stretch = b.stretch AND t.start < b.end AND b.start < t.end")
    seen = (t.join(b, overlap, "left").groupBy("t.id", "t.text_key", "t.value", "t.context", "t.follows", "t.start", "t.end")
            .agg(F.min(F.when(F.col("b.kind").isNotNull(), F.struct("b.kind", "b.start"))).alias("match")))
    known = _joined(seen).where("context IS NOT NULL").checkpoint()
    links = known.groupBy("context", "value").agg(F.min("seed").alias("seed")).checkpoint()
    sizes = links.groupBy("context").agg(F.count("*").alias("tokens"))
    seeds = links.where("seed IS NOT NULL").groupBy("value", F.col("seed").alias("kind")).agg(F.lit(1.0).alias("belief"))
    beliefs = seeds
    for _ in range(rounds):
        scores = (links.select("context", "value").join(beliefs, "value").groupBy("context", "kind").agg(F.sum("belief").alias("sum"))
                  .join(sizes, "context").select("context", "kind", (F.col("sum") / (F.col("tokens") + 1)).alias("score")).checkpoint())
        spread = links.where("seed IS NULL").select("context", "value").join(scores, "context").groupBy("value", "kind").agg(F.max("score").alias("belief"))
        beliefs = seeds.union(spread)
    best = (scores.where(F.col("score") >= trust).groupBy("context").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind")))
    return known.where("seed IS NULL").join(best, "context").select("id", "text_key", "kind", "start", "end")


def _joined(tokens: DataFrame) -> DataFrame:
    """Neighbouring tokens as one, with the context of the first, if the same pattern's match or none covers them."""
    in_order = Window.partitionBy("id", "text_key").orderBy("start")
    opens = ~(F.col("follows") & F.col("match").eqNullSafe(F.lag("match").over(in_order)))
    runs = tokens.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(in_order))
    parts = F.sort_array(F.collect_list(F.struct("start", "value")))
    return (runs.groupBy("id", "text_key", "run")
            .agg(F.array_join(F.transform(parts, lambda part: part["value"]), " ").alias("value"), F.min(F.struct("start", "context"))["context"].alias("context"),
                 F.min("start").alias("start"), F.max("end").alias("end"), F.min("match")["kind"].alias("seed")).drop("run"))


def span_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts of the patterns' finds per kind, and all spans as text: ``kind:start:end``, joined by commas."""
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: k == F.lit(kind)), False)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(id_column, *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
