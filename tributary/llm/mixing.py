"""Mix sources to target weights by drawing blocks of words.

Each source's documents are laid end to end and cut into blocks of a fixed
number of words. The mix has a slot for each block it takes. Slots are dealt to
output shards at random, so the sources in a shard are a multinomial draw whose
totals meet the targets. A source's slots go through its blocks in
pseudorandom order, all of them once before any comes again.

All random choices are hashes of a seed and of positions, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import checkpoint_root

WORD = "[^\\x20\\x09-\\x0D]+"
#: A word with the white space behind it, and a text's first word also with what is before it.
_STEP = "(?:\\A[\\x20\\x09-\\x0D]+)?[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]*"
#: Parts that each source is laid out in, so that no window holds a whole source.
PARTS = 4096
#: Primes just above 2^32.
PRIMES = (4294967311, 4294967357, 4294967371, 4294967377, 4294967387, 4294967389, 4294967459, 4294967477)
_SLOTS_AT_ONCE = 4096
NO_SOURCE = ""


def _key(source: Column) -> Column:
    """A source's name behind a sign, so that rows without one have a key too and joins needn't compare nulls."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(NO_SOURCE))


def _name(key: Column) -> Column:
    return F.when(key != NO_SOURCE, F.substr(key, F.lit(2)))


def placed(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> tuple[DataFrame, DataFrame]:
    """Documents with their place in their source, and the words of each part of each source.

    Sources are keyed by ``_key``. A document's key is (``source``, ``part``, ``ordinal``), which also tells
    repeated rows apart; ``first`` counts the words before it in its source.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(text_column).cast("string")
    sized = (docs.select(F.col(id_column).alias("id"), text.alias("text"), _key(F.col(source_column)).alias("source"))
             .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("order", F.xxhash64("text", "id")).withColumn("part", F.pmod("order", F.lit(PARTS)).cast("int")))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words")).checkpoint()
    before = parts.withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words"))
    inside = Window.partitionBy("source", "part").orderBy("order", "id", "size")
    rows = (sized.withColumn("ordinal", F.row_number().over(inside))
            .withColumn("inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    return rows.join(before.hint("merge"), ["source", "part"]).select("source", "part", "ordinal", "id", "text", "size",
                                                                     (F.col("before") + F.col("inside")).alias("first")), parts


def source_targets(parts: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: float = 2) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, get the ``weights`` in turn and
    divide ``share`` times all words by them. No target exceeds ``repeats``
    times its source's words; what is over goes to the other sources by
    weight, until none is above.

    Sources that reach their limit are those with the least words per weight.
    So the sources are taken in that order, and each gets its weight's part of
    what those before it have left, or its limit if that is less.
    """
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source") == NO_SOURCE, "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    need = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    onwards = need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = need.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(float(repeats))
    ranked = sources.withColumn("weight", weight)
    level = ((F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    ranked = ranked.withColumn("rank", F.row_number().over(need)).withColumn("level", level)
    first_open = F.min(F.when(limit > F.col("level") * F.col("weight"), F.struct("rank", "level"))).over(Window.partitionBy())
    return (ranked.withColumn("shared", first_open["level"])
            .select("source", "source_size", F.least(limit, F.coalesce(F.col("shared") * F.col("weight"), limit)).alias("target")))


def drawn_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The mix as one row per slot: ``shard``, ``position`` (a random order in the shard), ``source``, ``block``."""
    plan = (targets.where("target > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("slots", F.round(F.col("blocks") * F.col("target") / F.col("source_size")).cast("long")).where("slots > 0"))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots))
    runs = (plan.withColumn("shards", shards)
            .withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {_SLOTS_AT_ONCE})"))).repartition("source", "run"))
    first = F.col("run") * _SLOTS_AT_ONCE
    slots = runs.withColumn("slot", F.explode(F.sequence(first, F.least(first + _SLOTS_AT_ONCE, F.col("slots")) - 1)))
    chance = F.xxhash64(F.lit(seed), "source", "slot")
    return slots.select(F.pmod(chance, F.col("shards")).alias("shard"), F.xxhash64(chance).alias("position"), "source",
                        _permuted(seed).alias("block"))


def _permuted(seed: int) -> Column:
    """The block of a slot: a permutation of the source's blocks, another one for each time through.

    Multiplying by a prime above the number of blocks, modulo that number, reaches each block once.
    """
    time_through = F.expr("slot div blocks")
    chance = F.xxhash64(F.lit(seed), "source", time_through)
    prime = F.element_at(F.array(*map(F.lit, PRIMES)), (F.pmod(chance, F.lit(len(PRIMES))) + 1).cast("int"))
    start = F.pmod(F.xxhash64(chance), F.col("blocks"))
    return F.pmod(F.pmod("slot", "blocks") * F.pmod(prime, "blocks") + start, "blocks")


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: float = 2,
        block_words: int = 128, shard_slots: int = 8192, seed: int = 0) -> DataFrame:
    """The mixed corpus: the pieces of documents that fill the slots of each shard.

    Returns ``shard``, ``position`` (of the slot), ``block``, ``first_word``
    (orders pieces in a slot), ``source``, ``id_column`` and ``text``. The
    pieces of a document, joined in order, give its text back. Null texts and
    those without words fill no slot. A source's words come within about one
    block of its target. A source may have up to 2^32 blocks; larger ones need a
    larger ``block_words``.
    """
    rows, parts = placed(docs, id_column, text_column, source_column)
    slots = drawn_slots(source_targets(parts, weights, share, repeats), block_words, shard_slots, seed)
    return _pieces(rows, slots, block_words).select(
        "shard", "position", F.col("slot_block").alias("block"), F.greatest("first", F.col("slot_block") * block_words).alias("first_word"),
        _name(F.col("source")).alias("source"), F.col("id").alias(id_column), "piece.text")


def _pieces(rows: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """The pieces of placed documents that fill the slots, once per slot, with the documents' keys."""
    steps = F.array(F.regexp_extract_all("text", F.lit(_STEP), F.lit(0)))
    cut = F.transform(steps, lambda all_steps: F.transform("blocks", lambda block: F.struct(
        block.alias("block"), F.array_join(F.slice(all_steps, _start(block, block_words) + 1, _length(block, block_words)), "").alias("text"))))
    pieces = (rows.where("size > 0").withColumn("blocks", _blocks(block_words))
              .select("source", "part", "ordinal", "id", "first", F.explode(cut[0]).alias("piece")))
    return pieces.withColumn("slot_block", F.col("piece.block")).join(slots.withColumnRenamed("block", "slot_block").hint("merge"), ["source", "slot_block"])


def mix_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
               weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: float = 2,
               block_words: int = 128, shard_slots: int = 8192, seed: int = 0) -> DataFrame:
    """The words of each document in the corpus that ``mix`` makes, one row per input row.

    Returns ``id_column``, ``size`` (words), ``source_size``, ``target`` (of
    its source) and ``taken`` (words, repeats counted).
    """
    rows, parts = placed(docs, id_column, text_column, source_column)
    targets = source_targets(parts, weights, share, repeats).checkpoint()
    made = _pieces(rows, drawn_slots(targets, block_words, shard_slots, seed), block_words)
    key = ["source", "part", "ordinal"]
    taken = made.groupBy(*key).agg(F.sum(F.regexp_count("piece.text", F.lit(WORD))).alias("taken"))
    return (rows.select(*key, "id", "size").join(taken, key, "left").join(targets, "source", "left")
            .select(F.col("id").alias(id_column), "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def _blocks(block_words: int) -> Column:
    """The blocks that a document with words lies in."""
    return F.expr(f"sequence(first div {block_words}, (first + size - 1) div {block_words})")


def _start(block: Column, block_words: int) -> Column:
    """How many of the document's words come before the block."""
    return F.greatest(block * block_words - F.col("first"), F.lit(0)).cast("int")


def _length(block: Column, block_words: int) -> Column:
    """How many of the document's words lie in the block."""
    end = F.least((block + 1) * block_words - F.col("first"), F.col("size"))
    return (end - _start(block, block_words)).cast("int")
