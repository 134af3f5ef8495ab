"""Catalog metadata as tables: profiles, snapshot diffs, lineage and usage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.envelope import read_object, string_of
from tributary.session import checkpoint_root

VIEW_SCHEMA = "type variant, entityUrn variant, section variant, actorUrn variant, timestamp long"
USAGE_TOPIC = "usage_events"


def profile_tables(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Rows and top-level columns of each catalogued table or view named in ``tables``.

    Only names the catalog lists are profiled; the row counts run as one job
    with one branch per table.
    """
    listed = {t.name for t in spark.catalog.listTables()}
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("dataset"), "row_count",
                     F.lit(len(spark.table(name).columns)).alias("column_count"))
             for name in tables if name in listed]
    if not parts:
        return spark.createDataFrame([], "dataset string, row_count bigint, column_count int")
    return reduce(DataFrame.unionByName, parts)


def diff_against(previous: DataFrame, current: DataFrame, key: str = "dataset") -> DataFrame:
    """Stateful ingestion step: compare this run's keys with the previous run's."""
    p = previous.select(key).distinct().withColumn("then", F.lit(True))
    c = current.select(key).distinct().withColumn("now", F.lit(True))
    status = (F.when(F.col("now") & F.col("then"), F.lit("kept"))
              .when(F.col("now"), F.lit("added")).otherwise(F.lit("removed")))
    return c.join(p, key, "full_outer").select(key, status.alias("status"))


def current_snapshot(assets: DataFrame) -> DataFrame:
    """Rows of the largest snapshot number."""
    latest = assets.agg(F.max("snapshot").alias("snapshot"))
    return assets.join(F.broadcast(latest), "snapshot")


def dataset_edges(assets: DataFrame) -> DataFrame:
    """(dataset, upstream) edges of the current snapshot, once each."""
    return (current_snapshot(assets)
            .select("dataset", F.explode("upstreams").alias("upstream"))
            .where(F.col("upstream").isNotNull())
            .distinct())


def column_edges(assets: DataFrame) -> DataFrame:
    """(dataset, column) to (upstream, upstream_column) edges of the current snapshot."""
    return (current_snapshot(assets)
            .select("dataset", F.explode("column_lineage").alias("e"))
            .select("dataset", F.col("e.column").alias("column"), F.col("e.upstream").alias("upstream"),
                    F.col("e.upstream_column").alias("upstream_column"))
            .distinct())


def transitive_upstreams(edges: DataFrame, node: Sequence[str], upstream: Sequence[str], max_depth: int | None = 10) -> DataFrame:
    """Every node reachable upstream in 1 to ``max_depth`` hops (None: any number), with the fewest hops.

    Each round doubles the length of the known ways: one of k+1 to 2k hops is a
    way of exactly k hops and a known one behind it. A chain of 500 nodes thus
    takes ten rounds. Only pairs not reached before are kept, so a cycle ends
    the search, and a node is never its own upstream.
    """
    checkpoint_root(edges.sparkSession)
    node, upstream = list(node), list(upstream)
    key = node + upstream
    rounds = [edges.select(*key).distinct().where(~_same(node, upstream)).withColumn("depth", F.lit(1)).checkpoint()]
    depth = 1
    while max_depth is None or depth < max_depth:
        known = reduce(DataFrame.unionByName, rounds)
        behind = known.select(*[F.col(name).alias(f"_from_{i}") for i, name in enumerate(node)],
                              *[F.col(name).alias(f"_to_{i}") for i, name in enumerate(upstream)], F.col("depth").alias("_further"))
        longest = rounds[-1].where(F.col("depth") == depth)
        if longest.isEmpty():
            break
        ways = (longest.join(behind, [longest[name] == behind[f"_from_{i}"] for i, name in enumerate(upstream)])
                .select(*node, *[F.col(f"_to_{i}").alias(name) for i, name in enumerate(upstream)],
                        (F.col("depth") + F.col("_further")).alias("depth")))
        if max_depth is not None:
            ways = ways.where(F.col("depth") <= max_depth)
        fresh = (ways.where(~_same(node, upstream)).groupBy(*key).agg(F.min("depth").alias("depth"))
                 .join(known.select(*key), key, "left_anti").checkpoint())
        if fresh.isEmpty():
            break
        rounds.append(fresh)
        depth *= 2
    return reduce(DataFrame.unionByName, rounds)


def reachable(edges: DataFrame, node: str, target: str, first: DataFrame) -> DataFrame:
    """Every pair that starts with the edges ``first`` and goes on along ``edges``, with its fewest hops.

    Goes hop by hop, because few nodes are visited from few starts. Pairs and
    edges are joined by sorting, as they can be too many for a broadcast.
    """
    checkpoint_root(edges.sparkSession)
    latest = first.select(node, target).distinct().where(F.col(node) != F.col(target)).withColumn("depth", F.lit(1)).checkpoint()
    hops = edges.select(F.col(node).alias("_from"), F.col(target).alias("_to")).distinct().checkpoint()
    levels = [[latest]]
    for depth in count(2):
        seen = reduce(DataFrame.unionByName, chain.from_iterable(levels))
        step = latest.join(hops.hint("merge"), F.col(target) == F.col("_from")).select(node, F.col("_to").alias(target)).distinct()
        latest = (step.where(F.col(node) != F.col(target)).join(seen.select(node, target).hint("merge"), [node, target], "left_anti")
                  .withColumn("depth", F.lit(depth)).checkpoint())
        if latest.isEmpty():
            return seen
        _keep(levels, latest)


def _keep(levels: list[list[DataFrame]], rows: DataFrame, most: int = 16) -> None:
    """Add a table to the first level; ``most`` tables of a level become one of the next.

    However many rounds a search takes, its results thus stay few tables, and a row is seldom written again.
    """
    for level in levels:
        level.append(rows)
        if len(level) < most:
            return
        rows = reduce(DataFrame.unionByName, level).hint("rebalance").checkpoint()
        level.clear()
    levels.append([rows])


def _same(node: Sequence[str], upstream: Sequence[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(n) == F.col(u) for n, u in zip(node, upstream)])


def tag_exposure(assets: DataFrame, tag: str = "pii") -> DataFrame:
    """Datasets of the current snapshot without ``tag`` that draw on datasets with it, however indirectly.

    Searches from the tagged datasets along the lineage, so only datasets that
    depend on them are visited.
    """
    snapshot = current_snapshot(assets)
    tagged = snapshot.where(F.array_contains("tags", tag)).select(F.col("dataset").alias("tagged")).distinct()
    uses = dataset_edges(assets).select(F.col("upstream").alias("tagged"), "dataset")
    reached = reachable(uses, "tagged", "dataset", uses.join(tagged.hint("merge"), "tagged", "left_semi"))
    carries = tagged.select(F.col("tagged").alias("dataset"), F.lit(True).alias("_carries")).hint("merge")
    # An anti join would be pushed down to each table of pairs, with a sort for each.
    return (reached.groupBy("dataset").agg(F.count("*").alias("tagged_upstreams"), F.min("depth").alias("nearest"))
            .join(carries, "dataset", "left").where(F.col("_carries").isNull()).drop("_carries"))


def view_events(log: DataFrame) -> DataFrame:
    """Usage events from the topic whose value is a JSON object with an entity URN.

    The fields leave through ``inline``, so filters on them don't repeat the parse.
    """
    text = F.col("value").cast("string")
    names = (string_of(F.col("e")[name]).alias(name) for name in ("type", "entityUrn", "section", "actorUrn"))
    parsed = (log.where(F.col("topic") == USAGE_TOPIC).select(read_object(text, VIEW_SCHEMA).alias("e"))
              .select(F.inline(F.array(F.struct(*names, F.col("e.timestamp").alias("timestamp"))))))
    return parsed.where(F.col("entityUrn").isNotNull())


def usage_by_domain(views: DataFrame, assets: DataFrame, domain: str = "Telemetry") -> DataFrame:
    """Views per section and entity type of the current snapshot's datasets in ``domain``.

    Views are pre-aggregated per (dataset, section) before the join, so a
    dataset drawing a third of all views costs one partial row per partition.
    """
    per_dataset = views.groupBy("entityUrn", "section").agg(F.count(F.lit(1)).alias("views"))
    labelled = (current_snapshot(assets).where(F.col("domain") == F.lit(domain))
                .select(F.col("dataset").alias("entityUrn"), "entity_type"))
    return (per_dataset.join(labelled, "entityUrn")
            .groupBy("section", "entity_type").agg(F.sum("views").cast("long").alias("views")))


def dataset_view_counts(views: DataFrame, assets: DataFrame) -> DataFrame:
    """Views, distinct viewers and first and last view per dataset, flagging unknown datasets."""
    stats = (views.groupBy("entityUrn")
             .agg(F.count(F.lit(1)).alias("views"),
                  F.count_distinct("actorUrn").alias("viewers"),
                  F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    known = current_snapshot(assets).select(F.col("dataset").alias("entityUrn"),
                                            F.lit(True).alias("_known")).distinct()
    return (stats.join(known, "entityUrn", "left")
            .select(F.col("entityUrn").alias("dataset"), "views", "viewers",
                    F.timestamp_millis("_first").alias("first_view"),
                    F.timestamp_millis("_last").alias("last_view"),
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known")))


def change_impact(assets: DataFrame, views: DataFrame) -> DataFrame:
    """Per dataset of the current snapshot: the datasets built on it, and the owners and viewers of all of these and itself.

    There are far more pairs of datasets than datasets, so pairs hold short
    numbers instead of names. The checkpoint keeps the numbers as they are.
    """
    checkpoint_root(assets.sparkSession)
    datasets = current_snapshot(assets).select("dataset", "owners")
    names = datasets.select("dataset").where(F.col("dataset").isNotNull()).distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    edges = (dataset_edges(assets).join(names, "dataset").select(F.col("id").alias("user"), F.col("upstream").alias("dataset"))
             .join(names, "dataset").select("user", F.col("id").alias("used")))
    built = (transitive_upstreams(edges, ["user"], ["used"], None).select(F.col("used").alias("changed"), F.col("user").alias("id"))
             .unionAll(names.select(F.col("id").alias("changed"), "id")).checkpoint())
    people = (datasets.select("dataset", F.explode("owners").alias("person"), F.lit(True).alias("owns")).where(F.col("person").isNotNull())
              .unionAll(views.where(F.col("actorUrn").isNotNull()).select("entityUrn", "actorUrn", F.lit(False))).distinct())
    concerned = built.join(people.join(names, "dataset"), "id").select("changed", "person", "owns").distinct().groupBy("changed").agg(
        F.count_if("owns").alias("owners"), F.count_if(~F.col("owns")).alias("viewers"))
    return (names.withColumnRenamed("id", "changed")
            .join(built.groupBy("changed").agg((F.count("*") - 1).alias("downstream")), "changed")
            .join(concerned, "changed", "left")
            .select("dataset", "downstream", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("owners", "viewers"))))


def _both(rows: DataFrame, key: Sequence[str], value: str | None = None) -> DataFrame:
    """Rows of each snapshot beside those with the same ``key`` in the snapshot before it, as ``now`` and ``then``.

    They hold ``value``, or true, and null where the key is missing. The first snapshot has nothing before it.
    """
    numbers = rows.select("snapshot").distinct()
    steps = numbers.select("snapshot", F.lead("snapshot").over(Window.orderBy("snapshot")).alias("next"))
    held = F.lit(True) if value is None else F.col(value)
    nothing = F.lit(None)
    now = rows.join(steps.agg(F.min("snapshot").alias("first")), F.col("snapshot") > F.col("first")).select("snapshot", *key, held.alias("now"), nothing.alias("then"))
    then = rows.join(steps, "snapshot").where(F.col("next").isNotNull()).select(F.col("next").alias("snapshot"), *key, nothing.alias("now"), held.alias("then"))
    return now.unionByName(then).groupBy("snapshot", *key).agg(F.max("now").alias("now"), F.max("then").alias("then"))


def _in_both(rows: DataFrame) -> DataFrame:
    """(snapshot, dataset) of the datasets that the snapshot before has too."""
    return _both(rows.select("snapshot", "dataset").distinct(), ["dataset"]).where("now AND then").select("snapshot", "dataset")


def catalog_changes(assets: DataFrame) -> DataFrame:
    """Every label, owner, tag, term or lineage link that a dataset gained or lost since the snapshot before.

    Each field is a set of values. Nulls are no values, and order and repeats don't matter.
    """
    blank = lambda part: F.coalesce(part, F.lit(""))
    links = F.transform("column_lineage", lambda e: F.when(e.isNotNull(), F.concat_ws("\t", blank(e["column"]), blank(e["upstream"]), blank(e["upstream_column"]))))
    fields = {name: F.array(name) for name in ("platform", "entity_type", "domain")}
    fields |= {name: F.col(name) for name in ("owners", "tags", "terms", "upstreams")} | {"column_lineage": links}
    values = (assets.select("snapshot", "dataset", F.explode(F.array(*(F.struct(F.lit(name).alias("field"), value.alias("values")) for name, value in fields.items()))).alias("f"))
              .select("snapshot", "dataset", "f.field", F.explode("f.values").alias("value")).where(F.col("value").isNotNull()).distinct())
    changed = _both(values, ["dataset", "field", "value"]).where("now IS NULL OR then IS NULL")
    return (changed.join(_in_both(assets), ["snapshot", "dataset"], "left_semi")
            .select("snapshot", "dataset", "field", "value", F.when(F.col("now"), "added").otherwise("removed").alias("change")))


def schema_changes(schemas: DataFrame, assets: DataFrame) -> DataFrame:
    """Columns added, removed or retyped since the snapshot before, with the number of columns that draw on them."""
    columns = schemas.select("snapshot", "dataset", "column", "type").distinct()
    differs = _both(columns, ["dataset", "column"], "type").where("NOT now <=> then")
    links = (assets.select("snapshot", "dataset", F.explode("column_lineage").alias("e"))
             .select("snapshot", "dataset", "e.column", F.col("snapshot").alias("in"), "e.upstream", "e.upstream_column").na.drop())
    drawn = (transitive_upstreams(links, ["snapshot", "dataset", "column"], ["in", "upstream", "upstream_column"], None)
             .groupBy("snapshot", F.col("upstream").alias("dataset"), F.col("upstream_column").alias("column")).agg(F.count("*").alias("affected")))
    change = F.when(F.col("then").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("retyped")
    return (differs.join(_in_both(schemas), ["snapshot", "dataset"], "left_semi").join(drawn, ["snapshot", "dataset", "column"], "left")
            .select("snapshot", "dataset", "column", change.alias("change"), F.col("then").alias("old_type"), F.col("now").alias("new_type"),
                    F.coalesce("affected", F.lit(0)).alias("affected")))
