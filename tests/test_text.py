"""Text jobs checked against plain-Python versions over whole tables."""

from __future__ import annotations

import json

import pytest

from brute import counts, effective_lexicon, file_texts, ranked, tokens
from conftest import table_rows
from tributary.plans import text


@pytest.fixture(scope="module")
def lines(folder):
    return table_rows(folder, "book_lines")


def test_word_count_job_ranks_all_tokens(spark, folder, lines):
    got = sorted((r.word, r["count"], r.rank) for r in text.word_count_job(spark, folder).collect())
    want = sorted(ranked(counts((r["line"] for r in lines), "space")))
    assert got == want


@pytest.mark.parametrize("mode", ["space", "rtrim_space", "whitespace"])
def test_top_words_each_mode(spark, folder, lines, mode):
    got = [(r.rank, r.word, r["count"]) for r in text.top_words(spark, folder, mode, 10).collect()]
    want = [(i, w, n) for w, n, i in ranked(counts((r["line"] for r in lines), mode))[:10]]
    assert sorted(got) == want


def test_total_words_equals_sum_of_counts(spark, folder, lines):
    got = {r.mode: r.word_count for r in text.total_words(spark, folder).collect()}
    want = {m: sum(len(tokens(r["line"], m)) for r in lines)
            for m in ("space", "rtrim_space", "whitespace")}
    assert got == want


def test_frequent_words_ascending(spark, folder, lines):
    got = sorted((r.word, r["count"], r.rank) for r in text.frequent_words(spark, folder, 40).collect())
    c = counts((r["line"] for r in lines), "whitespace")
    want = ranked({w: n for w, n in c.items() if n > 40}, descending=False)
    assert got == sorted(want)


def test_top_pairs_document_is_compact_json(spark, folder, lines):
    doc = text.top_pairs_document(spark, folder).collect()[0].document
    top = ranked(counts((r["line"] for r in lines), "whitespace"))[:10]
    assert json.loads(doc) == [[w, n] for w, n, _ in top]
    assert doc == json.dumps([[w, n] for w, n, _ in top], ensure_ascii=False, separators=(",", ":"))


def test_counts_wide_in_list_order(spark, folder, lines):
    row = text.counts_wide(spark, folder).collect()[0]
    c = counts((r["line"] for r in lines), "whitespace")
    assert list(row) == [c.get(w, 0) for w in text.DEFAULT_WIDE_WORDS]


def test_assemble_files_round_trip(spark, folder, lines):
    got = {r.source: (r.line_count, r.text) for r in text.assemble_files(spark, folder).collect()}
    texts = file_texts(lines)
    assert {s: t for s, (_, t) in got.items()} == texts
    for s, (n, t) in got.items():
        assert n == len(t.split("\n")) - 1


def test_sentence_split_and_reassembly(spark, folder, lines):
    got = {}
    for r in text.sentence_split(spark, folder).collect():
        got.setdefault(r.source, {})[r.piece_no] = r.sentence
    for source, t in file_texts(lines).items():
        pieces = t.split(".")
        assert [got[source][i] for i in range(1, len(got[source]) + 1)] == pieces
    rebuilt = {r.source: r.text for r in text.reassemble_sentences(spark, folder).collect()}
    assert rebuilt == {s: ".".join(t.split(".")) for s, t in file_texts(lines).items()}


def test_sentiment_jobs_agree(spark, folder, lines):
    lex = effective_lexicon(table_rows(folder, "lexicon"))
    want_total = sum(lex.get(t, 0) for r in lines for t in tokens(r["line"], "whitespace"))
    assert text.corpus_sentiment(spark, folder).collect()[0].sentiment == want_total
    hits = {r.word: (r.polarity, r.occurrences, r.contribution)
            for r in text.lexicon_hits(spark, folder).collect()}
    c = counts((r["line"] for r in lines), "whitespace")
    assert hits == {w: (p, c.get(w, 0), p * c.get(w, 0)) for w, p in lex.items()}
    per_line = {(r.source, r.line_no): r.sentiment for r in text.line_sentiment(spark, folder).collect()}
    assert per_line == {(r["source"], r["line_no"]): sum(lex.get(t, 0) for t in r["line"].split(" "))
                        for r in lines}


def test_word_table_numbers_reading_order(spark, folder, lines):
    got = sorted((r.id, r.word) for r in text.word_table(spark, folder).collect())
    ordered = sorted(lines, key=lambda r: (r["source"].encode(), r["line_no"]))
    want = [t for r in ordered for t in tokens(r["line"], "whitespace")]
    assert got == list(enumerate(want, start=1))


def test_exports_read_back_unchanged(spark, folder, lines):
    c = counts((r["line"] for r in lines), "space")
    rows = text.word_count_exports(spark, folder).collect()
    for fmt in ("json", "csv", "parquet", "avro"):
        assert {(r.word, r["count"]) for r in rows if r.format == fmt} == set(c.items()), fmt
    sizes = {r.format: (r.files, r.bytes) for r in text.format_footprint(spark, folder).collect()}
    assert set(sizes) == {"json", "csv", "parquet"} and all(b > 0 for _, b in sizes.values())
