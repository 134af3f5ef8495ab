"""SimHash fingerprints of texts, and search for those within a few bits.

Each pair of neighbouring words is a term. Its hash votes on every bit of the
fingerprint, with the length of its first word as weight, so that short common
words count less.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"
#: Longest word length that adds to a term's weight.
HEAVIEST = 12
#: Two counters, one in each half of a 64-bit integer.
_HALVES = 0x0000000100000001


def fingerprints(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """The fingerprint of each text, beside the other columns.

    The other columns must tell the rows apart; rows that are equal in all of
    them, such as repeated rows, give one row. Null and empty texts have
    fingerprint zero. Votes are summed before they are shuffled.
    """
    keys = [column for column in texts.columns if column != text_column]
    words = texts.select(*keys, F.split(F.btrim(F.coalesce(F.col(text_column).cast("string"), F.lit("")), F.lit(_SPACE)),
                                        f"[{_SPACE}]+").alias("_words"))
    following = F.slice("_words", F.lit(2), F.greatest(F.size("_words") - 1, F.lit(0)))
    terms = (words.select(*keys, F.explode(F.arrays_zip(F.col("_words").alias("a"), following.alias("b"))).alias("_term"))
             .select(*keys, F.least(F.length("_term.a"), F.lit(HEAVIEST)).cast("long").alias("_weight"),
                     F.xxhash64("_term.a", "_term.b").alias("_hash")))
    votes = [F.sum(F.shiftrightunsigned("_hash", k).bitwiseAND(F.lit(_HALVES)) * F.col("_weight")).alias(f"_v{k}") for k in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)
    bits = [F.when(2 * _half(k) > F.col("_all"), F.lit((1 << k) - (1 << 64 if k == 63 else 0))).otherwise(F.lit(0).cast("long"))
            for k in range(64)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return counted.select(*keys, total.alias("fingerprint"))


def _half(bit: int) -> Column:
    """The votes for one bit."""
    votes = F.col(f"_v{bit % 32}")
    return F.shiftrightunsigned(votes, 32) if bit >= 32 else votes.bitwiseAND(F.lit(0xFFFFFFFF))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the cosine that their differing bits suggest."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / 64)))


def within(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs (``query``, ``found``, ``bits``) of a query's and an index's ``fingerprint`` within ``radius`` bits.

    Both sides are made distinct first. The 64 bits are cut into ``blocks``;
    differing bits touch at most ``radius`` of them, so a pair agrees in all of
    some ``blocks - radius``. There is one table per choice of that many
    blocks, keyed by their bits. A pair counts in the first table it meets in.
    """
    if not 0 <= radius < blocks <= 64:
        raise ValueError("blocks must exceed the radius")
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    tables = [sum(masks[k] for k in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in tables]

    def keyed(side: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                         for k, mask in enumerate(signed)))
        return side.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(keys).alias("key"))

    differ = F.expr("query ^ found")
    first = F.lit(len(signed))
    for k, mask in reversed(list(enumerate(signed))):
        first = F.when(differ.bitwiseAND(F.lit(mask)) == 0, k).otherwise(first)
    q, i = keyed(queries, "query").alias("q"), keyed(index, "found").alias("i")
    same = (F.col("q.key.table") == F.col("i.key.table")) & (F.col("q.key.bits") == F.col("i.key.bits"))
    return (q.join(i, same & (F.bit_count(differ) <= radius) & (first == F.col("q.key.table")))
            .select("query", "found", F.bit_count(differ).alias("bits")))


def compare_edits(texts: DataFrame, radius: int = 3) -> DataFrame:
    """How far fingerprints follow edits: each text against its edited form and against the next text.

    Reads ``doc_id``, ``next_id``, ``text`` and ``edited``. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, and for documents whose id is divisible
    by 20 ``near_copies``: other fingerprints within ``radius`` bits.
    """
    forms = F.array(F.struct(F.lit(False).alias("edited"), F.coalesce("text", F.lit("")).alias("text")),
                    F.struct(F.lit(True).alias("edited"), F.coalesce("edited", F.lit("")).alias("text")))
    rows = (texts.select("doc_id", "next_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                         F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), F.explode(forms).alias("form"))
            .select("doc_id", "next_id", "n_chars", "edited_sha256", "form.edited", "form.text"))
    prints = (fingerprints(rows).groupBy("doc_id", "next_id", "n_chars", "edited_sha256")
              .agg(F.max(F.when(~F.col("edited"), F.col("fingerprint"))).alias("fingerprint"),
                   F.max(F.when(F.col("edited"), F.col("fingerprint"))).alias("edited_fingerprint")).checkpoint())
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    found = (within(prints.where("doc_id % 20 = 0"), prints, radius).where("query <> found")
             .groupBy(F.col("query").alias("fingerprint")).agg(F.count("*").alias("others")))
    digits = lambda name: F.lpad(F.lower(F.hex(name)), 16, "0").alias(name)
    return (prints.join(following, "next_id", "left").join(found, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", digits("fingerprint"), digits("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
                    F.when(F.expr("doc_id % 20 = 0"), F.coalesce("others", F.lit(0))).alias("near_copies")))
