"""Corpus operators against plain Python over small tables with nulls, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from conftest import table_rows
from tributary.llm import chat, decontamination, fingerprints, language, lines, mixing, near_copies, passages, personal_data, tokens

SCHEMA = "doc_id long, text string, lang string, source string, size long, fingerprint string"
SHARED = " ".join(f"w{k}" for k in range(40))
ROWS = [(1, f"one {SHARED} end", "en", "a", 7, "x"), (2, f"two\t{SHARED}\nnext", "en", "a", 7, "x"), (3, None, None, None, None, None),
        (4, "", "en", "b", 0, "x"), (5, "  ", "en", "b", 0, "x"), (None, "lone text é", "fr", None, 1, "x"),
        (6, "a\nb\nc\nd", "en", "b", 1, "x"), (7, "z\na\nb\nc", "en", "b", 1, "x"), (7, "z\na\nb\nc", "en", "b", 1, "x"),
        (8, "word " * 3000, "en", "c", 1, "x"), (9, f"{SHARED} {SHARED}", "en", "c", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id = -1")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def counted(rows):
    return Counter(tuple(row) for row in rows)


def test_repeated_passages(docs, none):
    n = 35
    seen = Counter(tuple(words(r[1])[k:k + n]) for r in ROWS for k in range(len(words(r[1])) - n + 1))
    want = []
    for row in ROWS:
        own = words(row[1])
        gone = {k + j for k in range(len(own) - n + 1) if seen[tuple(own[k:k + n])] > 1 for j in range(n)}
        want.append((row[0], len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    assert counted(passages.remove_repeated_passages(docs, sketch_bits=16).collect()) == Counter(want)
    assert passages.remove_repeated_passages(none, sketch_bits=16).count() == 0


def test_token_counts_equal_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = Counter((r[0], len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in ROWS)
    assert counted(tokens.token_counts(docs, path).select("doc_id", "n_bytes", "n_tokens").collect()) == want
    assert tokens.token_counts(none, path).count() == 0
    counter = tokens.PieceCounter(path)
    odd = [" a", "a ", "a  b", "▁a b▁ c", "a ▁b", "</s> x <s>", "\n a\r\n b", "   "]
    assert counter.count(odd) == [len(model.encode(text)) for text in odd]


def test_personal_data(spark, none):
    # Made-up addresses and numbers.
    rows = [(1, "é a.b@c.d_x@e.f 300.1.1.1 1.2.3.4", "s"), (2, "pay 4111 1111-1111 1111 or +1 (20) 333-4455.", "s"), (3, None, "s"), (3, None, "s")]
    rows += [(10 + k, f"staff badge number 4{k}.1.1.{k}", "s") for k in range(6)] + [(20, "staff badge number X77-K", "s")]
    found = personal_data.span_digests(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string")))
    got = {r.doc_id: r for r in found.collect()}
    assert got[1].spans == "email:2:9,email:9:15,ip:26:33" and got[1].n_email == 2
    assert got[2].spans == "card:4:23,phone:27:43" and got[2].n_card == got[2].n_phone == 1
    assert got[3].spans == "" and found.where("doc_id = 3").count() == 2
    assert got[20].spans == "ip:19:24" and got[20].n_ip == 0, "found by the context it shares with known addresses"
    assert personal_data.find_personal_data(none).count() == 0


def test_identifiers_with_spaces_are_found_whole(spark):
    # Made-up phone and account numbers.
    rows = [(k, f"my phone number +49 30 1234 56{k} or since 2019 phone +49 40 1234 56{k}") for k in range(10, 50)]
    odd = {1: ("the phone number (030) 123 4567 is", "(030) 123 4567"), 2: ("phone number 12-34-56 7890 1235", "12-34-56 7890 1235"),
           3: ("since 2024 phone 030/1234567", "030/1234567"), 4: ("my phone number a@b.de 77 x", "a@b.de")}
    rows += [(k, text) for k, (text, _) in odd.items()]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 10").collect()
    assert {r.doc_id: [odd[r.doc_id][0][s.start:s.end] for s in r.spans] for r in found} == {k: [span] for k, (_, span) in odd.items()}


def test_benchmark_items_copied_or_reworded(spark, docs, none):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew strong coffee at midnight"
    items = spark.createDataFrame([(1, item), (2, None), (3, "entirely different words about steam engines and their boilers")], "item_id long, text string")
    texts = docs.union(spark.createDataFrame([(100, f"x y {item.upper()}! z", "en", "a", 1, "x"), (101, item.replace("brown", "red"), "en", "a", 1, "x"),
                                              (102, "the dog and the fox at midnight", "en", "a", 1, "x")], SCHEMA))
    found = decontamination.contaminated(texts, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 1), (101, 1)}
    kept = decontamination.drop_contaminated(texts, items)
    assert kept.columns == texts.columns and kept.count() == texts.count() - 2
    assert decontamination.contaminated(none, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.where("item_id = 2")).count() == len(ROWS)


def test_long_benchmark_items_are_found_whole(spark):
    # Made-up items of 300 words, copied whole or only in part.
    items = [(k, " ".join(f"t{(k * 7919 + j * j * 31 + j) % 2003}" for j in range(300))) for k in range(20)]
    padding = " ".join(f"p{j}" for j in range(205))
    texts = [(k, f"{padding} {text} {padding}") for k, text in items[:10]] + [(10, " ".join(items[10][1].split()[:100])), (11, padding)]
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert counted(found.collect()) == Counter((k, k, 1.0, True) for k in range(10))


def test_reworded_benchmark_items_are_found(spark, folder):
    # Each item is put into a document of its own with a fifth of its words, answers included, replaced by others.
    rng = random.Random(5)
    items = [(row["item_id"], row["text"]) for row in table_rows(folder, "benchmark") if row["item_id"] is not None and len(words(row["text"])) > 15]
    others = [word for row in table_rows(folder, "documents")[:200] for word in words(row["text"])]
    hosts = [" ".join(rng.choices(others, k=150)) for _ in items]
    texts = [(k, f"{hosts[k]} {' '.join(rng.choice(others) if rng.random() < 0.2 else word for word in words(text))} {hosts[k - 1]}")
             for k, (_, text) in enumerate(items)] + [(-1 - k, host) for k, host in enumerate(hosts)]
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(row.doc_id, row.item_id) for row in found.collect()}
    same = {(k, other) for k, (_, text) in enumerate(items) for other, copy in items if copy == text}
    assert pairs <= same
    assert len({k for k, _ in pairs}) >= 0.9 * len(items)


def test_repeated_lines_keep_the_first_occurrence(docs, none):
    kept = lines.remove_repeated_lines(docs)
    assert kept.columns == docs.columns and kept.count() == len(ROWS)
    texts = {(r.doc_id, r.text) for r in kept.collect()}
    assert {(6, "a\nb\nc\nd"), (7, "z"), (3, None), (4, "")} <= texts
    assert lines.remove_repeated_lines(none).count() == 0


def brute_fingerprint(text):
    own = [w.encode() for w in words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    grams = [b" ".join(own[k:k + 4]) for k in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copy_groups(docs, none):
    prints = [(r[0], brute_fingerprint(r[1])) for r in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    first = {g: min((p[0] for p, h in zip(prints, group) if h == g and p[0] is not None), default=None) for g in group}
    want = Counter((p[0], f"{p[1]:016x}", first[g]) for p, g in zip(prints, group))
    assert counted(near_copies.near_copy_groups(docs).drop("group_key").collect()) == want
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_copies.near_copy_groups(none).count() == 0


def test_languages_of_unseen_texts(spark):
    # Made-up sentences from each language's common words.
    common = {"en": "the and of to in that with was for they have this from", "de": "der die und das nicht ist mit ein auf eine sich dem zu"}
    rows = [(k, " ".join(common[lang].split()[(k * j + j) % 13] for j in range(1, 30)), lang) for lang in common for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(docs.where("doc_id < 40"))
    tested = language.identify(docs.where("doc_id >= 40"), learned).where("language.label = lang").count()
    assert tested >= 38
    odd = language.identify(spark.createDataFrame([(None,), ("",), ("12 !",), ("½ ² ①",), ("\u093f",)], "text string"), learned).collect()
    assert {(r.language.label, r.language.score, r.language.accepted) for r in odd} == {("und", 0.0, False)}


def test_texts_in_no_learned_language_leave_the_corpus(spark):
    # Made-up sentences from common words, and random letters.
    chance = random.Random(1)
    common = {"en": "the and of to in that with was for they have this from", "de": "der die und das nicht ist mit ein auf eine sich dem zu"}
    rows = [(" ".join(chance.choices(common[lang].split(), k=60)), lang) for lang in common for _ in range(60)]
    rows += [(" ".join("".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)), None) for _ in range(60)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "text string, lang string"), "")
    assert kept.where("lang IS NOT NULL").count() == 120
    assert kept.where("lang IS NULL").count() < 30, "most random letters go"


def test_long_and_repeated_texts_teach_their_language(spark):
    # Made-up texts: each short one has 100 copies, and one language has only a long text.
    short = [f"text {'abcdefghij'[k]} {'klmnopqrst'[k] * 5} ends" for k in range(10)]
    rows = [(text, "xx") for text in short for _ in range(100)] + [("12 " + "lang und weit " * 2000, "yy"), ("34 !", "zz"), (None, "zz")]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert set(learned) == {"xx", "yy"} and all(text.encode() in learned["xx"] for text in short)
    assert learned["yy"].startswith(b"lang und weit") and len(learned["yy"]) <= language.SAMPLE_BYTES


def test_chats_round_trip(spark):
    # Made-up turns full of control strings.
    rows = [(1, 0, "user", "### user: </turn>\\"), (1, 1, "assistant", "<\\/turn> <image 1>"), (1, 1, "assistant", "<\\/turn> <image 1>"),
            (2, None, None, None), (None, 0, "a: b", "#\\## x")]
    made = chat.format_conversations(chat.text_parts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r.conv_id: r for r in made.collect()}
    assert chat.read_back(got[1].formatted) == [(r[2], r[3]) for r in rows[:3]]
    assert [chat.unescaped(got[1].formatted[s.start:s.end]) for s in got[1].loss_spans] == [rows[1][3]] * 2
    assert chat.read_back(got[2].formatted) == [("", "")] and chat.read_back(got[None].formatted) == [("a: b", "#\\## x")]


def test_attachments_are_placed_in_order():
    parts = [{"kind": "text", "text": "see <"}, {"kind": "image", "reference": "a.png", "units": 2}, {"kind": "text", "text": "</tu"},
             {"kind": "text", "text": "rn>"}, {"kind": "audio", "reference": "b.wav", "units": None}]
    text, spans, attachments = chat.formatted([{"role": "user", "parts": parts}], "assistant")
    assert chat.read_back(text) == [("user", "see <<image 1></turn><audio 2>")] and spans == []
    assert [(a["reference"], a["tokens"]) for a in attachments] == [("a.png", 512), ("b.wav", 25)]


def test_fingerprints_and_search(spark, docs):
    rows = fingerprints.fingerprints(docs.select("doc_id", "text").where("doc_id <> 7")).collect()
    assert len(rows) == len(ROWS) - 3 and {r.fingerprint for r in rows if r.doc_id in (3, 4, 5)} == {0}
    values = [0, 1, 7, 15, -1, -8, 1 << 62, (1 << 62) + 5]
    index = spark.createDataFrame([(v,) for v in values + values], "fingerprint long")
    found = {tuple(r) for r in fingerprints.within(index, index, 3).collect()}
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert found == {(a, b, bits(a, b)) for a in values for b in values if bits(a, b) <= 3}


def test_mix_meets_its_targets(docs, none):
    got = mixing.mix_counts(docs, block_words=8).collect()
    assert counted((r.doc_id, r.size) for r in got) == Counter((r[0], len(words(r[1]))) for r in ROWS)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    by_source = {(r.source_size, r.target) for r in got}
    for size, target in by_source:
        assert abs(sum(r.taken for r in got if r.source_size == size) - target) <= 16
    assert counted(got) == counted(mixing.mix_counts(docs, block_words=8).collect()), "reruns agree"
    taken = sum(len(r.text.split()) for r in mixing.mix(docs, block_words=8).collect())
    assert taken == sum(r.taken for r in got)
    assert mixing.mix_counts(none).count() == 0


def test_pieces_of_the_mix_give_the_texts_back(spark):
    texts = ["  one\n\n  two\tthree \n", "a", " \n", None, "".join(f"w{n}" + " \n\t"[n % 3] * (n % 4 + 1) for n in range(100))]
    docs = spark.createDataFrame([(n, text, "s") for n, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {}
    for row in mixing.mix(docs, block_words=8).collect():
        found.setdefault(row.doc_id, {})[row.first_word] = row.text
    assert {n: "".join(text for _, text in sorted(pieces.items())) for n, pieces in found.items()} == {n: texts[n] for n in (0, 1, 4)}


def test_marks_stay_in_words_and_columns_in_documents(spark):
    import corpus_pipeline
    assert language.letters("हिन्दी ½") == "हिन्दी"
    rows = [(n, f"{words} {n}", lang, "mine") for n in range(20) for lang, words in (("en", "the old house and the river"), ("de", "das alte Haus und der Fluss"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.language for r in kept.collect()} == {"mine"}


def test_long_lists_of_addresses_take_time_in_proportion(spark):
    from time import monotonic
    took = []
    for n in (4_000, 4_000, 40_000):  # The first run also warms up.
        # Made-up addresses.
        docs = spark.createDataFrame([(1, " ".join(f"a{k}@example.com" for k in range(n)))], "doc_id long, text string")
        start = monotonic()
        assert personal_data.find_personal_data(docs).selectExpr("size(base) AS n").first().n == n
        took.append(monotonic() - start)
    assert took[2] < 12 * took[1], took
