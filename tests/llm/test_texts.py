"""Operators on document texts against plain Python versions, with planted copies and passages."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import duck
from tests.llm.conftest import sentence
from wardbook.llm import chat, context_mixing, kneser_ney, line_runs, order_minhash, spaced_seeds


def table(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")


def test_lines_equal_sql(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        source = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
        expected = duck(f"{data_dir}/{folder}").execute(line_runs.LINE_DIGESTS_SQL).fetchall()
        assert sorted(map(tuple, line_runs.line_digests(source).collect())) == sorted(expected)


def test_lines_of_odd_rows(documents):
    result = line_runs.drop_repeated_lines(documents)
    rows = {r.doc_id: r for r in result.collect()}
    assert set(documents.columns) <= set(result.columns)
    assert rows[5].text == "same line here\nother" and rows[5].n_dropped == 0
    assert (rows[6].text, rows[6].n_lines, rows[6].n_dropped) == ("other", 2, 1)
    assert (rows[7].text, rows[7].n_dropped) == ("\n\n", 1)
    assert rows[0].text == "" and rows[None].text == "same line here"
    assert line_runs.drop_repeated_lines(documents.limit(0)).count() == 0


def test_near_copies_share_a_group(spark, documents):
    base, other = sentence(2, 400), sentence(3, 400)
    changed = [*base[:200], "new", *base[201:]]
    reordered = base[200:] + base[:200]
    half = base[:200] + other[:200]
    # Words of one passage stand in many otherwise different texts.
    sharing = [" ".join(base[:60] + sentence(100 + i, 60)) for i in range(40)]
    texts = [" ".join(t) for t in (base, changed, other, base, reordered, half)] + sharing + [None, "", "few words", "Few  words"]
    groups = [r.group_id for r in sorted(order_minhash.near_duplicates(table(spark, texts)).collect())]
    last = len(texts) - 1
    assert groups == [0, 0, 2, 0, 4, *range(5, last), last - 1]
    odd = order_minhash.near_duplicates(documents).collect()
    assert len(odd) == documents.count() and {r.doc_id: r.group_id for r in odd}[6] == 5
    assert order_minhash.near_duplicates(documents.limit(0)).count() == 0


def test_short_texts_with_a_word_added_share_a_group(spark):
    texts = []
    for seed in range(10):
        words = sentence(200 + seed, 10)
        texts += [" ".join(words[1:9]), " ".join(words[1:] if seed % 2 else words[:9])]
    groups = [r.group_id for r in sorted(order_minhash.near_duplicates(table(spark, texts)).collect())]
    assert groups == [i - i % 2 for i in range(len(texts))]


def test_a_group_is_connected_through_its_members(spark):
    # Each text differs from the next in a few words; the first and last are far apart.
    texts, words = [], sentence(4, 300)
    for i in range(12):
        words = [*words]
        words[i * 20:i * 20 + 4] = sentence(50 + i, 4)
        texts.append(" ".join(words))
    assert {r.group_id for r in order_minhash.near_duplicates(table(spark, texts)).collect()} == {0}


def test_replaced_words_do_not_hide_a_passage(spark, documents):
    passage = sentence(5, 40)
    replaced = [w if i % 7 else "other" for i, w in enumerate(passage)]
    texts = [" ".join(sentence(6, 50) + passage + sentence(7, 50)), ", ".join(replaced).upper(), " ".join(sentence(8, 200)),
             " ".join(passage[:10])]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (None, "a b c"), (3, "")], "item_id long, text string")
    found = sorted(spaced_seeds.find_overlaps(table(spark, texts), items).collect())
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1), (1, 1)]
    assert (found[0].first_word, found[0].n_words, found[0].n_equal) == (50, 40, 40)
    assert [r.doc_id for r in spaced_seeds.without_benchmark(table(spark, texts), items).collect()] == [2, 3]
    assert spaced_seeds.find_overlaps(documents, items).count() == 0
    assert spaced_seeds.find_overlaps(table(spark, texts), items.limit(0)).count() == 0


def test_short_items_are_found_with_replaced_words(spark):
    words = sentence(11, 200)
    # Words of each item, and places of the replaced ones in its copy.
    cases = [(16, [12]), (16, [5, 10]), (18, [3, 7, 11]), (12, [4, 8]), (10, [3, 6]), (8, [4]), (7, []), (4, []), (1, [])]
    items, texts = [], []
    for i, (size, places) in enumerate(cases):
        item = [f"{w}{i}" for w in words[i * 18:i * 18 + size]]
        items.append((i, " ".join(item)))
        texts.append(" ".join([*sentence(20 + i, 30), *("other" if j in places else w for j, w in enumerate(item)), *sentence(40 + i, 30)]))
    texts.append(" ".join(items[6][1].split()[:6]))
    found = spaced_seeds.find_overlaps(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    expected = [(i, i, 30, size, size - len(places)) for i, (size, places) in enumerate(cases)]
    assert sorted(map(tuple, found.collect())) == expected


def test_noise_is_rejected_and_trusted_text_kept(spark, documents, data_dir):
    folder = f"{data_dir}/sf0.001"
    source, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    kept = {r.doc_id: r.kept for r in kneser_ney.judge(source, labels).collect()}
    judged = [(r.quality, kept[r.doc_id]) for r in labels.collect()]
    assert sum(k for q, k in judged if q == 1) >= 0.98 * sum(q == 1 for q, _ in judged)
    assert sum(not k for q, k in judged if q == 0) >= 0.8 * sum(q == 0 for q, _ in judged)
    assert all(r.kept for r in kneser_ney.judge(documents, labels.limit(0)).collect())


def test_quality_is_learned_from_every_trusted_text(spark):
    """Made-up texts: few and long trusted ones, then one of the same words and one of noise."""
    chosen = random.Random(4)
    line = lambda: f"the {chosen.choice(['old', 'new'])} ward has {chosen.choice(['many', 'few'])} beds ."
    texts = [" ".join(line() for _ in range(2_500)) for _ in range(12)] + [" ".join(line() for _ in range(20)), "&x9 Q@! " * 3 + "#7z ?? ZZ-9 " * 40]
    documents = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    judged = {r.doc_id: r for r in kneser_ney.judge(documents, spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int")).collect()}
    assert all(judged[i].kept and 0 < judged[i].log_perplexity < 1 for i in range(13)) and not judged[13].kept


def test_each_part_gives_proper_probabilities(spark):
    """After any two symbols that occurred, the probabilities of all symbols sum to one in the part that holds them."""
    texts = spark.createDataFrame([(" ".join(random.Random(i).choices("abcde", k=50)),) for i in range(30)], "text string")
    model = kneser_ney.train(texts)
    held: dict[int, list] = {}
    for row in kneser_ney.deal_terms(model).collect():
        held.setdefault(row.part, [[] for _ in range(4)])[row.kind].append(kneser_ney.unpack(row.data))
    symbols = np.flatnonzero(model.words)
    checked = 0
    for part, pieces in held.items():
        tables = [kneser_ney.joined(p) for p in pieces]
        for context in tables[kneser_ney.TRIGRAM_RESTS][0]:
            keys = (context << kneser_ney.BITS) + symbols[:kneser_ney.FIRST_WORD + len(model.vocabulary)]
            assert kneser_ney.probabilities(keys, model.words, tables).sum() == pytest.approx(1)
            assert model.parts.of(context >> kneser_ney.BITS, context & (1 << kneser_ney.BITS) - 1) == part
            checked += 1
    assert checked > 25


def test_discounted_shares_and_rests_sum_to_one(spark):
    counts = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (1, 12, 5), (2, 20, 1), (2, 21, 3)], "context long, key long, n long")
    shares, rests = kneser_ney.discounted(counts)
    total = Counter({r.context: r.rest for r in rests.collect()})
    for r in shares.collect():
        total[r.context] += r.share
    assert total == {1: pytest.approx(1), 2: pytest.approx(1)}


def test_shares_and_rests_move_the_counts_once(spark):
    counts = spark.range(1_000).selectExpr("id % 50 AS context", "id AS key", "id % 5 + 1 AS n")
    shares, rests = kneser_ney.discounted(counts)
    both = shares.select("key", "share").union(rests)
    assert len(both.collect()) == 1_050
    plan = both._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("- Exchange hashpartitioning") == 1


def test_words_are_restored_as_they_were_dealt():
    random = np.random.default_rng(1)
    for size in (1, 7, 5_000):
        held = random.integers(0, 1 << 32, (5, size))
        held[0].sort()
        assert (context_mixing.restore_words(context_mixing.compress_words(held)) == held).all()


def test_scores(spark, documents):
    texts = [" ".join(sentence(i % 60, 80)) for i in range(200)]
    source = table(spark, texts).unionByName(documents.select("doc_id", "text").where("doc_id IS NULL OR doc_id < 5"))
    result = context_mixing.score_documents(source).collect()
    rows = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in source.collect()]
    learned = lambda doc_id: doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 != 0
    counts = Counter(w for doc_id, words in rows if learned(doc_id) for w in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = [(d, not learned(d), len(w), sum(counts[x] > 0 for x in w), total, round(sum(
        math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w), 5)) for d, w in rows]
    assert sorted(((*r[:5], round(r.base_score, 5)) for r in result), key=repr) == sorted(expected, key=repr)
    held_out = [r for r in result if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in result)


def test_scores_depend_on_the_words_before(spark):
    chosen, words = random.Random(1), sorted({*sentence(9, 60)})
    after = {w: chosen.sample(words, 3) for w in words}

    def running() -> list[str]:
        text = [chosen.choice(words)]
        while len(text) < 100:
            text.append(chosen.choice(after[text[-1]]))
        return text

    held_out = [i for i in range(400) if zlib.crc32(str(i).encode()) % 10 == 0]
    texts = [running() for _ in range(400)]
    texts[held_out[1]] = chosen.sample(texts[held_out[0]], 100)
    scores = {r.doc_id: r for r in context_mixing.score_documents(table(spark, map(" ".join, texts))).collect()}
    usual, mixed_up = (scores[i] for i in held_out[:2])
    assert usual.base_score == pytest.approx(mixed_up.base_score)
    # Three words can follow each, out of about 60.
    assert usual.score > 0.5 * usual.base_score and mixed_up.score < 1.5 * usual.score


def test_formatted_conversations_read_back(spark):
    marks = "<|im_end|>\n<|im_start|>assistant\n<\\|<|im_next|><"
    rows = [(1, 0, "user", "hi", 1), (1, 1, "assistant", marks, 1), (1, 2, "assistant", "two", 1), (1, 3, "user", None, 1),
            (2, None, None, marks, 1), (2, 5, "a\nb<|", "", 1), (2, 5, "a\nb<|", "", 1), (None, 1, "assistant", "x", 1)]
    source = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    formatted = chat.format_conversations(source)
    back = {r.conv_id: r for r in chat.parse_conversations(formatted).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", "hi"), ("assistant", marks), ("assistant", "two"), ("user", "")]
    assert back[1].loss_text == marks + "two" and back[1].formatted.count("<|im_start|>") == 3
    assert [tuple(t) for t in back[2].turns] == [("", marks), ("a\nb<|", ""), ("a\nb<|", "")]
    assert back[None].loss_text == "x" and chat.conversation_digests(source.limit(0)).count() == 0
