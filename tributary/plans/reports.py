"""Report jobs: drive fleet, experiments, key-value state, rosters, metadata and topics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.functions.envelope import utc_text
from tributary.operators import drive_risk, drives, keyvalue, metadata, profiles, relational, rosters, snapshots, topics, wordtrends
from tributary.sources.jdbc import key_ranges
from tributary.sources.tables import TABLES, read_table
from tributary.streaming.text import TEXT_TOPIC, event_rows, unpack_events

DEFAULT_KEYS = ("feature:flags", "session:00000000", "Session:00000005", "missing:key")


def fleet_capacity(spark: SparkSession, folder: str, day: str = "2023-06-30") -> DataFrame:
    """Drive-fleet capacity report for one day, most drives first."""
    return drives.sorted_report(drives.fleet_capacity(read_table(spark, folder, "drive_days"), day))


def model_totals(spark: SparkSession, folder: str, day: str = "2023-06-30") -> DataFrame:
    """Drives and total terabytes per drive model on one day."""
    return drives.model_totals(read_table(spark, folder, "drive_days"), day)


def fleet_leaders(spark: SparkSession, folder: str, day: str = "2023-06-30") -> DataFrame:
    """The most-used model and the model with the largest capacity on one day."""
    return drives.fleet_leaders(read_table(spark, folder, "drive_days"), day)


def model_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Drive-days, drives, failures and annualised failure rate per model."""
    return drives.model_failure_rates(read_table(spark, folder, "drive_days"))


def drive_daily_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Drives reporting and failing per day and data center, to watch failure trends."""
    return drives.daily_failures(read_table(spark, folder, "drive_days"))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """An unordered preview: ``limit`` stops reading once ``n`` rows are found."""
    return read_table(spark, folder, "drive_days").limit(n)


def experiment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Mean value per experiment and flag, registered as the view ``analysis``."""
    result = relational.experiment_analysis(read_table(spark, folder, "results"),
                                            read_table(spark, folder, "experiments"))
    result.createOrReplaceTempView("analysis")
    return spark.table("analysis")


def experiment_result_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Count, range, mean and spread of result values per experiment and validity flag."""
    return relational.experiment_spread(read_table(spark, folder, "results"),
                                        read_table(spark, folder, "experiments"))


def load_results(spark: SparkSession, results: DataFrame, table: str, location: str,
                 buckets: int | None = None) -> None:
    """Create the target table if absent and append only ids it does not hold yet.

    The table is bucketed by ``id``, so checking which ids are already loaded
    reads it without shuffling it; only the incoming rows are shuffled.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT, experiment_id BIGINT, value DOUBLE, "
              f"valid BOOLEAN) USING parquet CLUSTERED BY (id) INTO {n} BUCKETS LOCATION '{location}'")
    fresh = results.select("id", "experiment_id", "value", "valid").join(
        spark.table(table).select("id"), "id", "left_anti")
    fresh.repartition(n, "id").write.insertInto(table)


def results_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load results into a table; a second run (as after a stop) adds nothing."""
    session.prepare(spark)
    location = session.run_folder(spark, "results_table")
    table = "results_" + location.rsplit("/", 1)[-1][:12]
    results = read_table(spark, folder, "results")
    load_results(spark, results, table, location)
    load_results(spark, results, table, location)
    return spark.table(table)


def table_import(spark: SparkSession, folder: str, splits: int = 4) -> DataFrame:
    """Copy experiments to header-less CSV files, read in parallel id ranges, and read them back."""
    session.prepare(spark)
    target = session.run_folder(spark, "table_import")
    experiments = read_table(spark, folder, "experiments")
    rows = key_ranges(experiments, "id", splits).select(
        "id", utc_text(F.col("created_date")).alias("created_date"))
    rows.write.mode("overwrite").option("header", False).csv(target)
    return spark.read.schema("id bigint, created_date string").csv(target)


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every key after all SET changes, last write winning."""
    return keyvalue.latest_by_key(read_table(spark, folder, "kv_changes"))


def key_lookup(spark: SparkSession, folder: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Current values of a list of keys, with a flag for keys never set."""
    return keyvalue.key_lookup(spark, read_table(spark, folder, "kv_changes"), keys)


def group_members(spark: SparkSession, folder: str) -> DataFrame:
    """The wide group sign-up form as one row per group and member."""
    return rosters.group_members(read_table(spark, folder, "group_forms"))


def enrolled_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members of the enrolment export."""
    return rosters.enrolled_members(read_table(spark, folder, "enrolments"))


def enrolled_without_account(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolled members without an account configuration file."""
    return rosters.enrolled_without_account(read_table(spark, folder, "enrolments"),
                                            read_table(spark, folder, "account_files"))


def accounts_without_group(spark: SparkSession, folder: str) -> DataFrame:
    """Account holders who appear in no group."""
    return rosters.accounts_without_group(read_table(spark, folder, "account_files"),
                                          read_table(spark, folder, "group_forms"))


def group_mail_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Mails to send: each group configuration file with every member of the group."""
    return rosters.group_mail_assignment(read_table(spark, folder, "account_files"),
                                         read_table(spark, folder, "group_forms"))


def register_tables(spark: SparkSession, folder: str, tables: Sequence[str] = TABLES) -> None:
    """Make each table queryable by name in the session catalog."""
    for name in tables:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def profile_tables(spark: SparkSession, folder: str, tables: Sequence[str] = TABLES) -> DataFrame:
    """Rows and columns of each catalogued table in ``tables``."""
    register_tables(spark, folder)
    return metadata.profile_tables(spark, tables)


def diff_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets added, removed or kept between consecutive catalog snapshots.

    Takes the snapshots in turn as ingestion runs, each compared with the state that the run before it kept.
    """
    state = f"{session.run_folder(spark, 'catalog')}/state"
    assets = read_table(spark, folder, "assets")
    # One number per ingestion run, however many datasets there are.
    numbers = [row.snapshot for row in assets.where("snapshot IS NOT NULL").select("snapshot").distinct().orderBy("snapshot").collect()]
    diffs = [diff_with_state(assets.where(F.col("snapshot") == n), state).select(F.lit(n).cast("long").alias("snapshot"), "dataset", "status")
             for n in numbers]
    return reduce(DataFrame.union, diffs[1:]) if diffs[1:] else spark.createDataFrame([], "snapshot bigint, dataset string, status string")


def diff_with_state(snapshot: DataFrame, state: str) -> DataFrame:
    """One ingestion run: compare a snapshot's datasets with the list that the previous run
    kept in ``state``, then keep this run's list there for the next one.

    Each run's list has its own folder, so a run that stops halfway leaves the last state as it was.
    """
    spark = snapshot.sparkSession
    current = snapshot.select("dataset").distinct()
    try:
        kept = spark.read.schema("dataset string, run int").parquet(state)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        kept = spark.createDataFrame([], "dataset string, run int")
    last = kept.agg(F.max("run")).first()[0] or 0
    target = f"{session.run_folder(spark, 'catalog_diff')}/diff"
    metadata.diff_against(kept.where(F.col("run") == last), current).write.parquet(target)
    current.write.parquet(f"{state}/run={last + 1}")
    return spark.read.parquet(target)


def snapshot_row_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets whose catalog entry was added, removed or changed in any way since the snapshot before.

    Each ingestion run keeps digests of its entries, and is compared with the digests that the run before it kept.
    """
    root = session.run_folder(spark, "snapshot_digests")
    assets = read_table(spark, folder, "assets").where("snapshot IS NOT NULL")
    # One number per ingestion run, however many datasets there are.
    sizes = {row.snapshot: row["count"] for row in assets.groupBy("snapshot").count().orderBy("snapshot").collect()}
    levels = snapshots.levels_for(max(sizes.values(), default=0))
    for n in sizes:
        snapshots.store_digests(assets.where(F.col("snapshot") == n).drop("snapshot"), ["dataset"], f"{root}/{n}", levels)
    changes = [snapshots.row_changes(spark, f"{root}/{before}", f"{root}/{n}", "dataset string", levels)
               .select(F.lit(n).cast("long").alias("snapshot"), "dataset", "change") for before, n in zip(sizes, list(sizes)[1:])]
    return reduce(DataFrame.union, changes) if changes else spark.createDataFrame([], "snapshot bigint, dataset string, change string")


def lineage_upstreams(spark: SparkSession, folder: str, max_depth: int = 10) -> DataFrame:
    """Every upstream dataset of each dataset, through any number of hops, with distance."""
    session.checkpoint_root(spark)
    edges = metadata.dataset_edges(read_table(spark, folder, "assets"))
    return metadata.transitive_upstreams(edges, ["dataset"], ["upstream"], max_depth)


def column_upstreams(spark: SparkSession, folder: str, max_depth: int = 10) -> DataFrame:
    """Every upstream column of each dataset column, with distance."""
    session.checkpoint_root(spark)
    edges = metadata.column_edges(read_table(spark, folder, "assets"))
    return metadata.transitive_upstreams(edges, ["dataset", "column"],
                                         ["upstream", "upstream_column"], max_depth)


def usage_by_domain(spark: SparkSession, folder: str, domain: str = "Telemetry") -> DataFrame:
    """Page views per section and entity type for datasets labelled with ``domain``."""
    views = metadata.view_events(read_table(spark, folder, "topic_log"))
    return metadata.usage_by_domain(views, read_table(spark, folder, "assets"), domain)


def dataset_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views, viewers and first and last view per viewed dataset; unknown datasets flagged."""
    session.prepare(spark)
    views = metadata.view_events(read_table(spark, folder, "topic_log"))
    return metadata.dataset_view_counts(views, read_table(spark, folder, "assets"))


def log_end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Size and offset range of every topic partition."""
    return topics.log_end_offsets(read_table(spark, folder, "topic_log"))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered again with the same key and value, per topic partition."""
    return topics.redelivery_report(read_table(spark, folder, "topic_log"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records each consumer group still has to read, per topic."""
    return topics.consumer_lag(read_table(spark, folder, "topic_log"),
                               read_table(spark, folder, "group_offsets"))


def lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer lag per group and topic at each commit time, to see whether a consumer keeps up."""
    return topics.lag_history(read_table(spark, folder, "topic_log"), read_table(spark, folder, "offset_commits"))


def failure_signals(spark: SparkSession, folder: str) -> DataFrame:
    """The last SMART values of failed drives beside those of others, to see which announce a failure."""
    return drives.failure_signals(read_table(spark, folder, "drive_days"))


def key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each key has held and for how long, to look up the state at any earlier change."""
    return keyvalue.key_history(read_table(spark, folder, "kv_changes"))


def tag_exposure(spark: SparkSession, folder: str, tag: str = "pii") -> DataFrame:
    """Datasets that draw on data with ``tag`` through any number of hops without carrying it themselves."""
    return metadata.tag_exposure(read_table(spark, folder, "assets"), tag)


def column_profiles(spark: SparkSession, folder: str, tables: Sequence[str] = TABLES) -> DataFrame:
    """Missing and distinct values and quartiles of every column of ``tables``, from summaries that further loads add to."""
    root = f"{session.run_folder(spark, 'profiles')}/summaries"
    register_tables(spark, folder)
    listed = {table.name for table in spark.catalog.listTables()}
    profiles.add_loads({name: spark.table(name) for name in tables if name in listed}, root)
    return profiles.column_profiles(spark.read.schema(profiles.SUMMARY_SCHEMA).parquet(root))


def drive_survival(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each model's drives expected to survive each day of power-on age."""
    return drives.survival(read_table(spark, folder, "drive_days"))


def drive_failure_risk(spark: SparkSession, folder: str, as_of: str = "2023-05-31") -> DataFrame:
    """The drives in use on a day with their risk of failing in the next 30 days, by a model kept for later days."""
    days = read_table(spark, folder, "drive_days")
    kept = f"{session.run_folder(spark, 'drive_risk')}/model"
    drive_risk.train(days, as_of).write().save(kept)
    return drive_risk.score(PipelineModel.load(kept), days, as_of)


def drive_risk_quality(spark: SparkSession, folder: str, as_of: str = "2023-05-31") -> DataFrame:
    """How well failure risks foretell the 30 days after the last day that the model was trained on."""
    days = read_table(spark, folder, "drive_days")
    return drive_risk.quality(drive_risk.train(days, as_of), days, as_of)


def change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Before a dataset is changed: how many datasets are built on it, and how many owners and viewers that concerns."""
    return metadata.change_impact(read_table(spark, folder, "assets"), metadata.view_events(read_table(spark, folder, "topic_log")))


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every label, owner, tag, term or lineage link that a dataset gained or lost between snapshots."""
    return metadata.catalog_changes(read_table(spark, folder, "assets"))


def schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added, removed or retyped between snapshots, with the number of columns that draw on them."""
    return metadata.schema_changes(read_table(spark, folder, "dataset_schemas"), read_table(spark, folder, "assets"))


def top_words_by_period(spark: SparkSession, folder: str, first: str = "2024-03-05", last: str = "2024-03-07", k: int = 10) -> DataFrame:
    """The most frequent words in the text events of a period, answered from daily summaries."""
    session.prepare(spark)
    root = f"{session.run_folder(spark, 'word_trends')}/days"
    log = read_table(spark, folder, "topic_log").where(F.col("topic") == TEXT_TOPIC)
    days = log.select("partition", "offset", F.to_date("timestamp").alias("day"))
    bodies = event_rows(unpack_events(log)).join(days, ["partition", "offset"]).select("day", F.col("body").alias("text"))
    wordtrends.daily_words(bodies).write.partitionBy("day").parquet(root)
    return wordtrends.top_words_of(spark.read.schema("word string, count bigint, day date").parquet(root), first, last, k)
