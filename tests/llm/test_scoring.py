import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationkit.llm import decontamination, fertility, language_model, pieces, toxicity

from .rows import SCHEMA, invented_documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_documents(), SCHEMA).repartition(2)


def test_distance_matches_the_usual_table():
    draw = random.Random(2)

    def table(item, text):
        before = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            now = [i]
            for j, d in enumerate(text, 1):
                now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (c != d)))
            before = now
        return min(before)

    for _ in range(500):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 9)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 14)))
        assert decontamination.best_distance(item, text) == table(item, text)


def test_benchmark_items_are_found_with_edits(spark):
    item = "Which of the seven stations on the northern coast closed before the storm of that year?"
    edited = item.replace("seven", "sevem").replace("storm", "strm")
    rows = [(1, f"Some words. {item} More."), (2, f"Start {edited.upper()}\n end"), (3, "Which of the seven stations?"),
            (4, None), (5, ""), (1, f"Some words. {item} More.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    hits = decontamination.benchmark_hits(docs, bench).select("doc_id", "item_id", "distance").collect()
    assert sorted(map(tuple, hits)) == [(1, 7, 0), (1, 7, 0), (2, 7, 2)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()) == [3, 4, 5]
    assert decontamination.benchmark_hits(docs, bench.limit(0)).count() == 0


def test_pieces_decode_to_the_source_text(docs):
    source = Counter((r.doc_id, r.text or "") for r in docs.collect())
    found = pieces.encode_documents(docs).collect()
    assert Counter((r.doc_id, r.text) for r in found) == source
    assert all(r.n_pieces == len(r.pieces) and (r.margin is None or r.margin >= 0) for r in found)


def test_nbest_matches_all_segmentations():
    vocabulary = [None, *range(256), "▁", "a", "b", "ab", "ba", "▁a", "aba", "▁ab"]
    scores = [-20.0] * 257 + [-3.0, -2.5, -2.6, -3.1, -3.3, -3.2, -5.05, -4.7]
    own = pieces.Segmenter(vocabulary, scores)
    known = {p: i for i, p in enumerate(vocabulary) if isinstance(p, str)}

    def every(text):
        if not text:
            yield 0.0, []
        for n in range(1, len(text) + 1):
            if text[:n] in known:
                for score, ids in every(text[n:]):
                    yield scores[known[text[:n]]] + score, [known[text[:n]], *ids]

    for text in ("abab", "a baab ab", " ab"):
        expected = sorted((s for s, _ in every("▁" + text.replace(" ", "▁"))), reverse=True)
        assert [s for s, _ in own.nbest(text, 12)] == pytest.approx(expected[:12])
        ids, score, margin = own.encode(text)
        assert (score, margin) == pytest.approx((expected[0], expected[0] - expected[1]))
    for text in ("", " ", "é▁\n x ", "a▁▁b", "\x00"):
        assert own.decode(own.encode(text)[0]) == text


def test_ties_and_long_runs_end(monkeypatch):
    vocabulary = [None, *range(256), "▁", "=", "==", "===", "x", "xx"]
    own = pieces.Segmenter(vocabulary, [-20.0] * 257 + [-1.0, -1.0, -2.0, -3.0, -1.5, -3.0])
    ways = own.search("=" * 8, 60)
    assert len(ways) == 60 and {score for score, _ in ways} == {-8.0}  # all 81 segmentations tie
    assert len({tuple(ids) for _, ids in ways}) == 60
    start = time.perf_counter()
    for sign in "=x":
        ids, score, margin = own.encode(sign * 100_000)
        assert own.decode(ids) == sign * 100_000 and margin == pytest.approx(0, abs=1e-6)
    assert time.perf_counter() - start < 20
    monkeypatch.setattr(pieces, "REMEMBERED", 0)  # nothing is remembered from one text to the next
    assert [own.decode(own.encode(t)[0]) for t in ("x == y", "==", "x == y")] == ["x == y", "==", "x == y"]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    rows = [(1, "He asked: who was first?  Nobody knew."), (2, "WHO WAS\nFIRST? x"), (3, "who was firs?"), (4, "xwho was first?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(5, "Who was first?"), (6, "Nobody k"), (7, " "), (8, "")], "item_id long, text string")
    hits = decontamination.benchmark_hits(docs, bench).select("doc_id", "item_id", "distance").collect()
    assert sorted(map(tuple, hits)) == [(1, 5, 0), (2, 5, 0)]


def test_benchmark_search_matches_comparing_every_item():
    draw = random.Random(12)
    items = [(n, "".join(draw.choice("ab ") for _ in range(draw.randint(5, 40))).strip() or "a") for n in range(40)]
    finder = decontamination.Finder(items, 0.1, 0)
    for _ in range(150):
        own = list(draw.choice(items)[1])
        for _ in range(draw.randint(0, 4)):
            own[draw.randrange(len(own))] = draw.choice(["", "a", "bb", "c"])
        text = "c" * draw.randint(0, 9) + "".join(own) + "cc"
        wanted = {n for n, (_, item) in enumerate(items) if decontamination.best_distance(item, text) <= int(len(item) * 0.1)}
        assert set(finder.find(text)) == wanted


def test_lexicon_matches_a_plain_search():
    draw = random.Random(3)
    own = toxicity.Lexicon({"ab": 1.5, "abc$": 4.0, "b$": 2.0, "ca": 3.0}, ("b ab", "ca b ab", "c"))  # made up for the test

    def plain(text):
        starts = [i for i, c in enumerate(text) if c != " " and (not i or text[i - 1] == " ")]
        whole = lambda i, word: text.startswith(word, i) and (text + " ")[i + len(word)] == " "
        spared = [(i, i + len(p)) for i in starts for p in own.exceptions if whole(i, p)]
        total = 0.0
        for i in starts:
            fits = [w for e, w in own.weights.items() if (whole(i, e[:-1]) if e.endswith("$") else text.startswith(e, i))]
            if fits and not any(a <= i < b for a, b in spared):
                total += max(fits)
        return total

    for _ in range(400):
        text = " ".join("".join(draw.choice("abc") for _ in range(draw.randint(1, 3))) for _ in range(draw.randint(0, 12)))
        assert own.weigh(text)[0] == pytest.approx(plain(text))
    start = time.perf_counter()
    assert own.weigh("b ab " * 100_000)[0] == 0.0
    assert time.perf_counter() - start < 20


def test_toxicity_learns_words_stems_and_spellings(spark):
    draw = random.Random(4)
    plain = ["river", "stone", "cloud", "window", "paper", "garden", "music", "bridge", "coffee", "letter"]

    def text(toxic):  # the insult "blorgish" is made up for the test
        words = [draw.choice(plain) for _ in range(draw.randint(5, 60))]
        if toxic:
            words.insert(draw.randint(0, len(words)), draw.choice(["blorgish", "blorgisher"]))
        return " ".join(words)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1), ("river", None)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert all((lexicon.score(text(t)) >= 0.7) == t for t in (True, False) * 30)
    assert lexicon.score("a river and a BL0RG1SH stone") >= 0.7
    assert lexicon.score("a river and a blоrgish stone") >= 0.7  # with a Cyrillic o
    assert lexicon.score("") < 0.7
    spared = toxicity.Lexicon(lexicon.weights, ("blorgish stone",), lexicon.curve)
    assert spared.score("a blorgish stone") < 0.7 <= spared.score("a blorgish river")
    docs = spark.createDataFrame([(1, text(True)), (2, text(False)), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in toxicity.drop_toxic(docs, lexicon).collect()) == [2, 3]
    assert toxicity.learn_lexicon(spark.createDataFrame(rows[:0], "text string, toxic int")).weights == {}


def test_language_model_beats_word_counts_on_unseen_texts(spark):
    draw = random.Random(6)
    tongues = [[f"{c}{i}" for i in range(40)] for c in "xyz"]
    rows = [(i, " ".join(draw.choice(tongues[i % 3]) for _ in range(draw.randint(5, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "never seen"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = F.col("doc_id") % 5 == 2
    found = language_model.score_documents(docs, out).collect()
    counts = Counter(w for i, t in rows if i % 5 != 2 for w in [*(t or "").lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    expected = {i: sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in [*(t or "").lower().split(), None]) for i, t in rows}
    assert len(found) == len(rows) and all(r.train_tokens == total for r in found)
    assert all(r.base_score == pytest.approx(expected[r.doc_id]) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.2 * sum(r.n_tokens for r in unseen)


def test_language_model_learns_from_texts_of_any_length(spark):
    draw = random.Random(7)
    tongues = [[f"{c}{i:02}" for i in range(40)] for c in "xyz"]
    rows = [(i, " ".join(draw.choice(tongues[i % 3]) for _ in range(26_000 if i < 9 else 50))) for i in range(30)]
    found = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 9).collect()
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.2 * sum(r.n_tokens for r in unseen)


def test_words_are_classed_by_all_documents(spark):
    draw = random.Random(8)
    tongues = [[f"{c}{i}" for i in range(20)] for c in "xyz"]
    # The last tongue is only spoken in one of a hundred documents.
    rows = [(" ".join(draw.choice(tongues[2 if i % 100 == 0 else i % 2]) for _ in range(20)),) for i in range(6_000)]
    training = spark.createDataFrame(rows, "text string").select(F.col("text").cast("binary").alias("_raw"))
    counts = Counter(w for t, in rows for w in t.split())
    hashes = dict(zip(counts, language_model._tokens([w.encode() for w in counts])[0][::2]))
    words = sorted(counts, key=hashes.get)
    classes = dict(zip(words, language_model.word_classes(
        training, np.array([hashes[w] for w in words]), np.array([counts[w] for w in words]), sum(counts.values()))))
    spoken = [{classes[w] for w in tongue} for tongue in tongues]
    assert all(language_model.OTHER not in s for s in spoken)
    assert not (spoken[0] & spoken[1] or spoken[0] & spoken[2] or spoken[1] & spoken[2])


def test_quality_rules(spark):
    draw = random.Random(8)
    plain = "the river runs past old stone houses and a small garden where people drink coffee in summer".split()
    rows = [(i, " ".join(draw.choice(plain) for _ in range(60)), "en") for i in range(80)]
    # The first odd text has about as many tokens as the plain ones, as bands hold for one length.
    odd = [(200, " ".join(draw.choice(plain) + "%$&" for _ in range(14)), "en"), (201, "river stone " * 40, "en"),
           (202, None, None), (203, "too few words", "en"), (204, "a\n\na\nb\na", "xx")]
    found = {r.doc_id: r for r in fertility.quality_verdicts(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].kept for i in range(80))
    assert not found[200].base_failed and not found[200].kept and found[200].n_symbols == 42
    assert all(found[i].base_failed and not found[i].kept for i in (201, 202, 203, 204))
    assert found[201].n_repeat_words == 80 and found[204].n_dup_lines == 2


def test_copies_of_a_text_do_not_set_its_band(spark):
    draw = random.Random(9)
    plain = "the river runs past old stone houses and a small garden where people drink coffee in summer".split()
    rows = [(i, " ".join(draw.choice(plain) for _ in range(60)), "en") for i in range(80)]
    odd = " ".join(draw.choice(plain) + "%$&" for _ in range(14))
    rows += [(1000 + i, odd, "en") for i in range(300)]
    found = fertility.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(found) == len(rows) and all(r.kept == (r.doc_id < 1000) for r in found)


def test_texts_of_unusual_length_or_language_are_judged_by_wider_bands(spark):
    draw = random.Random(10)
    plain = "the river runs past old stone houses and a small garden where people drink coffee in summer".split()
    rows = [(i, " ".join(draw.choice(plain) for _ in range(60)), "en") for i in range(80)]
    odd = " ".join(draw.choice(plain) + "%$&" for _ in range(30))
    rows += [(200, odd, "en"), (201, odd, "xx"), (202, " ".join(draw.choice(plain) for _ in range(90)), "en"),
             (203, " ".join(draw.choice(plain) for _ in range(60)), "xx")]
    found = fertility.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == {200, 201}
    assert [fertility.script(t) for t in ("Été 12", "река a", "12 é", "…", "")] == ["LATIN", "CYRILLIC", "LATIN", "", ""]
