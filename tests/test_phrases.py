"""Phrase sentiment against a reader that goes through each text word by word."""

from __future__ import annotations

import random

from conftest import table_rows
from tributary.operators import phrases
from tributary.plans import text

# Python's split() takes the same white space as the jobs.
NEGATED = ("no", "not")


def brute(lines, entries):
    """source -> (positive, negative, sentiment) for (source, line_no, line) and (word, polarity) rows."""
    known = {}
    for word, polarity in entries:
        known[tuple(word.split())] = max(polarity, known.get(tuple(word.split()), -1))
    known.pop((), None)
    files = {}
    for source, _, line in sorted(lines):
        files.setdefault(source, []).extend(line.split())
    out, longest = {}, max(map(len, known), default=0)
    for source, words in files.items():
        at, counts = 0, {1: 0, -1: 0}
        while at < len(words):
            size = next((n for n in range(longest, 0, -1) if tuple(words[at:at + n]) in known and at + n <= len(words)), 0)
            if size:
                counts[known[tuple(words[at:at + size])]] += 1
            at += size or 1
        out[source] = (counts[1], counts[-1], counts[1] - counts[-1])
    return out


def test_files_match_a_reader(spark, folder):
    lexicon = [(r["word"], r["polarity"]) for r in table_rows(folder, "lexicon") if r["polarity"] in (1, -1) and r["word"].strip()]
    entries = lexicon + [(f"{negation} {word}", -polarity) for word, polarity in lexicon for negation in NEGATED]
    want = brute([(r["source"], r["line_no"], r["line"]) for r in table_rows(folder, "book_lines")], entries)
    got = {r.source: (r.positive, r.negative, r.sentiment) for r in text.phrase_sentiment(spark, folder).collect()}
    assert got == want and any(sum(counts[:2]) for counts in want.values())


def test_overlapping_phrases_over_line_ends(spark):
    draw = random.Random(4)
    entries = [("a", 1), ("a b", -1), ("b a b", 1), ("a b a a c", 1), ("b", -1), ("b", 1), ("c c", -1), (" ", 1), ("c  a", -1)]
    lines = [(f"f{f}", n, draw.choice(["", " "]).join(["", *(draw.choice("abc ") + " " for _ in range(draw.randint(0, 6)))])) for f in range(40) for n in range(5)]
    rows = spark.createDataFrame(lines, "source string, line_no long, line string")
    for chosen in (entries, entries[:1], []):
        lexicon = spark.createDataFrame(chosen, "word string, polarity int")
        got = {r.source: (r.positive, r.negative, r.sentiment) for r in phrases.phrase_sentiment(rows, lexicon).collect()}
        assert got == brute(lines, chosen)


def test_rows_without_text_or_file_and_repeated_lines(spark):
    lines = [("a", 1, "no good"), ("a", 2, None), ("a", 2, None), ("a", 3, "good good"), ("a", 3, "good good"), ("b", 1, None), ("c", 1, " "), (None, 1, "good")]
    rows = spark.createDataFrame(lines, "source string, line_no long, line string")
    lexicon = spark.createDataFrame([("good", 1), ("good", 1), ("no good", -1), (None, 1), ("bad", None)], "word string, polarity int")
    got = sorted(map(tuple, phrases.phrase_sentiment(rows, lexicon).collect()), key=str)
    assert got == [("a", 4, 1, 3), ("b", 0, 0, 0), ("c", 0, 0, 0), (None, 0, 0, 0)]


def test_texts_are_cut_into_words_once_for_all_sizes(spark, capsys):
    lines = spark.createDataFrame([("a", 1, "not so very good at all, so good")], "source string, line_no long, line string")
    found = phrases.phrase_sentiment(lines, spark.createDataFrame([("good", 1), ("so very", 1), ("not so very good", -1)], "word string, polarity int"))
    assert found.collect() == [("a", 1, 1, 0)]
    found.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("posexplode") == 1


def test_only_overlapping_matches_are_read_in_order(spark, monkeypatch):
    lines = spark.createDataFrame([("a", 1, "good good so good"), ("a", 2, "no good bad"), ("a", 3, "no good at all good")], "source string, line_no long, line string")
    lexicon = spark.createDataFrame([("good", 1), ("bad", -1), ("no good", -1), ("good at all", 1)], "word string, polarity int")
    matches = phrases.phrase_matches(phrases.numbered_words(lines), phrases.phrase_tree(lexicon))
    given, running_before = [], phrases.running_before
    monkeypatch.setattr(phrases, "running_before", lambda rows, *args: given.append(rows.count()) or running_before(rows, *args))
    counted = phrases.read_in_order(matches).groupBy("source").sum("positive", "negative").collect()
    assert [tuple(row) for row in counted] == [("a", 4, 3)] and given == [4, 4]
