"""Small hand-checked examples; every row here is made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tributary.operators import drives, keyvalue, metadata, sentiment, telemetry, topics
from tributary.operators import text as ops

A_TXT = ["the cat  sat. ", "", "The good dog."]
B_TXT = ["good good\tbad the"]


def _lines(spark):
    rows = [("a.txt", i, line) for i, line in enumerate(A_TXT, start=1)]
    rows += [("b.txt", i, line) for i, line in enumerate(B_TXT, start=1)]
    return spark.createDataFrame(rows, "source string, line_no int, line string")


def test_words_per_file_in_each_mode(spark):
    got = {(r.source, r.mode): r.word_count for r in ops.words_per_file(_lines(spark)).collect()}
    assert got == {("a.txt", "space"): 9, ("a.txt", "rtrim_space"): 8, ("a.txt", "whitespace"): 6,
                   ("b.txt", "space"): 3, ("b.txt", "rtrim_space"): 3, ("b.txt", "whitespace"): 4}


def test_top_three_space_tokens(spark):
    top = ops.top_words(ops.word_counts(_lines(spark), "space"), 3).collect()
    assert [(r.rank, r.word, r["count"]) for r in top] == [(1, "", 3), (2, "good", 2), (3, "the", 2)]


def test_sentences_of_a_file(spark):
    pieces = ops.sentence_pieces(_lines(spark).where(F.col("source") == "a.txt")).collect()
    assert [r.sentence for r in sorted(pieces, key=lambda r: r.piece_no)] == \
        ["the cat  sat", " \n\nThe good dog", "\n"]


def test_exact_token_scoring(spark):
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1), ("bad", -1)], "word string, polarity int")
    df = spark.createDataFrame([(1, "good good bad Good bad.")], "id int, text string")
    assert sentiment.score_texts(df, ["id"], lexicon, "text").first().sentiment == 1


def test_capacity_report(spark):
    rows = [("2023-06-30", "s1", "ALPHA", "14000519643136"), ("2023-06-30", "s2", "ALPHA", "14000519643136"),
            ("2023-06-30", "s3", "BETA", "500107862016"), ("2023-06-30", "s4", "BETA", "-1"),
            ("2023-06-30", "s5", "GAMMA", "n/a"), ("2023-06-29", "s6", "ALPHA", "14000519643136")]
    df = spark.createDataFrame(rows, "date string, serial_number string, model string, capacity_bytes string")
    got = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in drives.fleet_capacity(df).collect())
    assert got == [("ALPHA", 14000, 28.0, 2), ("BETA", -1, -0.001, 1), ("BETA", 500, 0.5, 1),
                   ("GAMMA", None, None, 1)]


def test_words_are_numbered_across_files_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(ops, "CHUNK_ROWS", 2)
    got = [tuple(r) for r in ops.word_table(_lines(spark)).orderBy("id").collect()]
    assert got == list(enumerate("the cat sat. The good dog. good good bad the".split(), start=1))
    pieces = ops.sentence_pieces(_lines(spark)).orderBy("source", "piece_no").collect()
    assert [(r.piece_no, r.sentence) for r in pieces] == [
        (1, "the cat  sat"), (2, " \n\nThe good dog"), (3, "\n"), (1, "good good\tbad the\n")]


def test_neighbouring_and_distinctive_words(spark):
    pairs = ops.phrase_counts(spark.createDataFrame([("so so so",), ("a\u2028b\n",), ("one",), ("",)], "value string"))
    assert {tuple(r) for r in pairs.collect()} == {("so", "so", 2), ("a", "b", 1)}
    texts = spark.createDataFrame([("x", "the the cat"), ("y", "the dog ant"), ("z", " ")], "source string, text string")
    best = ops.distinctive_words(texts, 2).orderBy("source", "rank").collect()
    assert [tuple(r) for r in best] == [("x", 1, "cat", 1, 1.098612), ("x", 2, "the", 2, 0.81093),
                                        ("y", 1, "ant", 1, 1.098612), ("y", 2, "dog", 1, 1.098612)]


def test_history_of_a_key(spark):
    rows = [("k", "a", 1), ("k", "a", 2), ("k", "b", 5), ("k", "b", 5), ("k", "", 6), ("k", "a", 9), ("K", "a", 3)]
    changes = spark.createDataFrame(rows, "key string, value string, seq bigint")
    for block in (1, 4, 100):
        assert {tuple(r) for r in keyvalue.key_history(changes, block).collect()} == {
            ("k", "a", 1, 5), ("k", "b", 5, 6), ("k", "", 6, 9), ("k", "a", 9, None), ("K", "a", 3, None)}


def test_lag_counts_partitions_without_commits_and_rewound_groups(spark):
    start = datetime(2024, 1, 1)
    at = lambda minutes: start + timedelta(minutes=minutes)
    log = spark.createDataFrame([("t", p, n, at(n)) for p in (0, 1) for n in range(10)],
                                "topic string, partition int, offset bigint, timestamp timestamp")
    commits = [("g", "t", 0, 2, at(4)), ("g", "t", 0, 2, at(4)), ("g", "t", 0, 1, at(6)), ("g", "t", 7, 1, at(20)), ("g", "u", 0, 3, at(1))]
    frame = spark.createDataFrame(commits, "consumer_group string, topic string, partition int, next_offset bigint, committed_at timestamp")
    got = {(r.topic, r.committed_at): r.lag for r in topics.lag_history(log, frame).collect()}
    assert got == {("t", at(4)): 3 + 5, ("t", at(6)): 6 + 7, ("t", at(20)): 9 + 10, ("u", at(1)): 0}


def test_tags_spread_along_lineage_and_cycles(spark):
    rows = [(1, "old", ["pii"], ["a"]), (2, "a", ["pii"], ["c"]), (2, "b", None, ["a", "a", "gone"]), (2, "c", [], ["b"]),
            (2, "d", ["pii", "x"], None), (2, "e", ["PII"], ["c", "d"]), (2, "f", ["x"], ["old"])]
    assets = spark.createDataFrame(rows, "snapshot bigint, dataset string, tags array<string>, upstreams array<string>")
    assert {tuple(r) for r in metadata.tag_exposure(assets).collect()} == {("b", 1, 1), ("c", 1, 2), ("e", 2, 1)}


def test_long_lineage_stays_few_tables(spark, capsys):
    uses = spark.createDataFrame([(i, i + 1) for i in range(24)], "a long, b long")
    found = metadata.reachable(uses, "a", "b", uses.where("a = 0"))
    assert {tuple(r) for r in found.collect()} == {(0, i, i) for i in range(1, 25)}
    found.explain()
    assert capsys.readouterr().out.count("ExistingRDD") < 12


def test_clean_messages_fill_in_and_set_aside(spark):
    def message(created=5, cid="c", modality=5000, unit="kW", sensor="1", nested=False, tail=""):
        payload = {"sensor_id": sensor, "modality": modality, "unit": unit, "temporal_aspect": "real_time"}
        return json.dumps({"payload": payload if nested else json.dumps(payload), "created_at": created, "correlation_id": cid}) + tail
    values = [message(), message(), message(created="7.5"), message(created="soon", cid=3), message(nested=True, cid="n"),
              message(unit="kwh"), message(modality=600001), message(tail=" x"), message(modality="NaN"), None, None]
    log = spark.createDataFrame([(0, n, None, v) for n, v in enumerate(values)], "partition int, offset bigint, key string, value string")
    clean = telemetry.clean_messages(log.withColumn("key", F.encode("key", "UTF-8")).withColumn("value", F.encode("value", "UTF-8"))).collect()
    kinds = {r.offset: r.kind for r in clean}
    assert kinds == {0: "published", 2: "published", 3: "published", 4: "published"} | dict.fromkeys((5, 6, 7, 8, 9), "quarantine")
    sent = {r.offset: json.loads(r.value) for r in clean if r.kind == "published"}
    assert {json.loads(m["payload"])["modality"] for m in sent.values()} == {5.0}
    assert (sent[0]["created_at"], sent[2]["created_at"]) == (5, 7.5) and sent[3]["created_at"] > 1.6e9
    assert sent[4]["correlation_id"] == "n" and len(sent[3]["correlation_id"]) == 36
