"""The whole preparation of a small invented corpus."""

import random

import corpus_pipeline
from stationkit.llm import pieces

WORDS = "river stone cloud window paper garden music bridge coffee letter harbour winter candle market signal forest".split()
ITEM = "Which of the seven stations on the northern coast closed before the storm of that year?"


def test_each_stage_takes_effect_on_odd_rows(spark, scratch):
    draw = random.Random(1)

    def text(n=40, extra=()):
        words = [draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(n)]
        for word in extra:
            words.insert(draw.randint(0, n), word)
        return " ".join(words)

    insult = ["blorgish"]  # made up for the test
    rows = [(i, text(extra=insult if i % 4 == 0 else ()) + ("\nSubscribe now" if i % 3 == 1 else "")) for i in range(1, 200)]
    plain = [r for r in rows if r[0] % 4]
    rows += [(300, plain[0][1]), (301, text() + " " + ITEM), (302, None), (303, ""), (304, "= " * 20 + "=" * 3000), (None, text()), rows[1], rows[1]]
    docs = [(i, t, "en", "made up", None if t is None else len(t), "x") for i, t in rows]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, _key string"),
              "labels": ([(i, 1, int(i % 4 == 0)) for i in range(1, 200)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, ITEM)], "item_id long, text string")}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{scratch}/{name}.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    kept = {i for i, _ in plain} | {304, None}
    # Blank texts are near duplicates of each other, and the copy goes.
    assert set(found) - {302, 303} == kept and len(set(found) & {302, 303}) == 1
    by_id = dict(rows)
    assert all(r.text == by_id[i].replace("\nSubscribe now", "") for i, r in found.items() if i in kept)
    own = pieces.Segmenter(*pieces.load_vocabulary())
    assert all(own.decode(r.pieces) == r.text for r in found.values())


def test_an_empty_corpus_stays_empty(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
