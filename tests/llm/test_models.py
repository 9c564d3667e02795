"""Models against held-out rows and identities; embeddings against brute force."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from carepulse.llm import embeddings, language_model, mixing, quality, toxicity


def _word(draw):
    return "".join(draw.choice(("ba", "do", "ki", "lu", "me", "no")) for _ in range(draw.randint(1, 3)))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: bad ones repeat a word, toxic ones hold an invented insult."""
    draw, rows = random.Random(3), []
    for i in range(600):
        words = [_word(draw) for _ in range(draw.randint(20, 60))]
        bad, toxic = i % 5 == 0, i % 3 == 0
        if bad:
            words = [w for w in words[:6] for _ in range(8)]
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(("grumblefink", "snotwhistle")))
        rows.append((i, " ".join(words), int(not bad), int(toxic)))
    rows += [(1000, None, None, None), (1001, "", None, None), (1002, "ba " * 50_000, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def _right(scored, labels, name, least):
    held = scored.join(labels, "doc_id").where(f"doc_id % 4 = 1 and {name} is not null")
    return held.agg(F.avg(((F.col("score") >= least).cast("int") == F.col(name)).cast("double"))).first()[0]


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    ensemble = quality.fit_quality(docs, labels.where("doc_id % 4 != 1"))
    scored = quality.score_quality(docs, ensemble)
    assert _right(scored, labels, "quality", 0.5) > 0.97
    assert scored.where("score between 0 and 1").count() == docs.count()
    assert ensemble.describe()


def test_quality_without_labels_is_one_half(labelled):
    docs, labels = labelled
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0)))
    assert {r.score for r in scored.select("score").distinct().collect()} == {0.5}


def test_toxicity_on_held_out_texts(labelled):
    docs, labels = labelled
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where("doc_id % 4 != 1")))
    assert _right(scored, labels, "toxic", 0.5) > 0.97
    assert scored.where("score between 0 and 1").count() == docs.count()


def test_language_model_beats_smoothed_counts_and_sums_to_one(spark):
    # made-up texts whose words are mostly common ones and now and then new
    draw = random.Random(6)
    text = lambda: " ".join(_word(draw) if draw.random() < 0.7 else _word(draw) + _word(draw) + _word(draw) for _ in range(60))
    rows = [(i, text(), i % 4 == 1) for i in range(300)] + [(400, None, True), (401, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    model, words, pairs = language_model.fit_model(docs.where("not held_out"))
    assert math.isclose(words.agg(F.sum("chance")).first()[0] + model.unseen, 1, abs_tol=1e-9)
    chances = pairs.join(words.select("word", "chance"), "word").join(words.select(F.col("word").alias("context"), "left"), "context")
    own = F.sum(F.col("left") * F.col("chance") * (F.pow(F.lit(10.0), "gain") - 1))
    sums = [r[0] for r in chances.groupBy("context", "left").agg(own.alias("own")).select(F.col("own") + F.col("left")).collect()]
    assert len(sums) == words.count() and np.allclose(sums, 1)
    scored = language_model.score_texts(docs)
    held = scored.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1] and scored.count() == docs.count()


def test_language_model_prefers_usual_word_order(spark):
    # made-up texts in which every word has two usual successors; odd rows have the same words shuffled
    draw, names, rows = random.Random(8), [a + b for a in "bdkl" for b in "aeiou"], []
    for i in range(200):
        at, words = draw.randrange(20), []
        for _ in range(50):
            words.append(names[at])
            at = (3 * at + draw.choice((1, 8))) % 20
        rows.append((2 * i, " ".join(words), i >= 160))
        if i >= 160:
            rows.append((2 * i + 1, " ".join(draw.sample(words, 50)), True))
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == len(rows)
    for i in range(320, 400, 2):
        assert math.isclose(found[i].base_score, found[i + 1].base_score)
        assert found[i].score > found[i + 1].score + 10


def test_texts_are_scored_a_share_at_a_time(spark, monkeypatch):
    # made-up texts, many enough for several buckets of word pairs
    draw = random.Random(9)
    rows = [(i, " ".join(_word(draw) for _ in range(40)), i % 4 == 1) for i in range(120)] + [(120, None, True), (121, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 500)
    write, written = language_model.stored, []

    def stored(df, purpose, *instead_of):
        table = write(df, purpose, *instead_of)
        written.extend([table.count()] if purpose == "scored-texts" else [])
        return table

    monkeypatch.setattr(language_model, "stored", stored)
    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    assert len(written) > 1 and sum(written) == len(found) == len(rows) and max(written) < 0.6 * len(rows)
    assert all(found[i].n_tokens == len((text or "").split()) + 1 for i, text, _ in rows)


def test_scoring_makes_no_row_for_each_text_and_bucket(spark, monkeypatch):
    # made-up texts, whose words and word pairs are spread over many buckets
    draw = random.Random(10)
    rows = [(i, " ".join(_word(draw) for _ in range(40)), i % 4 == 1) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 500)
    run, made = type(docs).mapInArrow, []

    def counted(df, function, schema, *more):
        made.append(n := spark.sparkContext.accumulator(0))

        def each(batches):
            for batch in function(batches):
                n.add(batch.num_rows)
                yield batch

        return run(df, each, schema, *more)

    monkeypatch.setattr(type(docs), "mapInArrow", counted)
    assert language_model.score_texts(docs).count() == len(rows)
    assert 0 < max(n.value for n in made) < 3 * len(rows)


def test_word_counts_keep_one_slice_in_memory():
    # made-up texts: five slices of four-letter words
    n = 5 * language_model.COUNTED_BYTES // 500
    letters = np.random.default_rng(5).integers(97, 101, (n, 100, 5), dtype=np.uint8)
    letters[:, :, 4] = 32
    batch = pa.RecordBatch.from_arrays([pa.array([text.tobytes().decode() for text in letters])], ["text"])
    tracemalloc.start()
    counted = sum(pc.sum(part["n"]).as_py() for part in language_model._count_words(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == n * 101 and peak < 20 * language_model.COUNTED_BYTES


def test_seating_bounds():
    customers = np.array([0, 1, 5, 1000, 10**7])
    tables = language_model.seat(np.random.default_rng(1), customers, np.full(5, 2.0), 0.5)
    assert (tables <= customers).all() and (tables[1:] >= 1).all() and tables[0] == 0


def test_mixing_reaches_its_targets(spark):
    draw, own = random.Random(4), {"x": ("uno", "dos"), "y": ("one", "two")}
    rows = [(i, " ".join(draw.choice((*own["x" if i % 4 else "y"], "zz")) for _ in range(50)), "x" if i % 4 else "y") for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, lang string")
    model = mixing.fit_domains(docs, "lang")
    rates = mixing.domain_rates(docs, model, {"x": 0.5, "y": 0.5}, least=1.0).join(docs, ["doc_id", "lang"], "left").where("lang is not null")
    used = {r.lang: r.n for r in rates.groupBy("lang").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n")).collect()}
    assert 0.9 < used["x"] / used["y"] < 1.1 and used["x"] >= 600 * 50
    mixed = mixing.mix_domains(docs, model, {"x": 0.5, "y": 0.5}, least=1.0)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.count()
    assert mixing.mix_domains(docs, {}, {}).count() == docs.count()


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(260, 16))
    x[60:200] = x[:20].repeat(7, 0) + draw.normal(size=(140, 16)) * 0.12
    x[200:210] = x[0]
    rows = [(i, [float(v) for v in np.float32(row)]) for i, row in enumerate(x)]
    odd = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [None] * 16), (504, [])]
    found = {r.vec_id: r for r in embeddings.embedding_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.float32(x).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(260)] == linked.sum(1).tolist()
    for i in range(260):
        assert all(found[i].component_id == found[int(j)].component_id <= i for j in np.flatnonzero(linked[i]))
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


@pytest.mark.parametrize("cells", [8, 64])
def test_cells_with_margins_find_the_links(cells):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 32))
    near = x + draw.normal(size=x.shape) * 0.4
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    x, near = unit(x), unit(near)
    centres = embeddings.fit_centres(x, cells)
    (home, own), (other, theirs) = (embeddings.nearby_cells(v, centres, embeddings.border_margin(0.9)) for v in (x, near))
    pairs = np.flatnonzero((x * near).sum(1) >= 0.9)
    met = own[np.arange(3000), other] | theirs[np.arange(3000), home]
    assert len(pairs) > 1000 and met[pairs].all()


@pytest.mark.parametrize("length", [2, 4, 64])
def test_every_link_is_found_in_any_dimension(spark, monkeypatch, length):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 40)
    draw = np.random.default_rng(9)
    x = draw.normal(size=(600, length))
    x[300:] = x[:300] + draw.normal(size=(300, length)) * 0.4
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    found = embeddings.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    x /= np.linalg.norm(x, axis=1)[:, None]
    assert [r.n_links for r in found] == ((x @ x.T >= 0.9).sum(1) - 1).tolist()


def test_links_over_cells_and_blocks_are_counted_once(spark, monkeypatch):
    """Many small cells and blocks give the counts and groups of brute force."""
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 300)
    monkeypatch.setattr(embeddings, "BLOCK_NUMBERS", 0)
    draw = np.random.default_rng(5)
    x = np.repeat(draw.normal(size=(500, 4)), 6, 0) + draw.normal(size=(3000, 4)) * 0.05
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    found = {r.vec_id: r for r in embeddings.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.999).collect()}
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.999
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(3000)] == linked.sum(1).tolist()
    assert all(found[int(i)].component_id == found[int(j)].component_id for i, j in np.argwhere(linked)[::7])


def test_vectors_without_clusters_are_shuffled_a_few_copies_at_a_time(spark, monkeypatch):
    """However many blocks have to meet, no comparison step takes more than a few copies of the table."""

    def count_rows(keys, similarity):
        def run(batches):
            yield pa.RecordBatch.from_arrays([pa.array([sum(b.num_rows for b in batches)]), *[pa.nulls(1, pa.int64())] * 2], ["a", "b", "links"])

        return run

    steps, store = [], embeddings.stored

    def seen(df, purpose, *old):
        table = store(df, purpose, *old)
        if purpose == "cosine-links":
            steps.append(table.agg(F.sum("a")).first()[0])
        return table

    monkeypatch.setattr(embeddings, "CELL_VECTORS", 500)
    monkeypatch.setattr(embeddings, "BLOCK_NUMBERS", 0)
    x = np.random.default_rng(6).normal(size=(7000, 32))
    table = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1)[:, None]
    found = embeddings.embedding_groups(table, 0.7).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == ((x @ x.T >= 0.7).sum(1) - 1).tolist()
    monkeypatch.setattr(embeddings, "_compare", count_rows)
    monkeypatch.setattr(embeddings, "stored", seen)
    embeddings.embedding_groups(table, 0.7)
    assert sum(steps) == 7 * 7000 and max(steps) <= 3 * 7000


def test_tables_without_usable_vectors(spark):
    none = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in embeddings.embedding_groups(none).orderBy("vec_id").collect()] == [(1, 0, 1, True), (2, 0, 2, True)]
    assert embeddings.embedding_groups(none.limit(0)).collect() == []


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_rates_meet_the_targets_in_few_passes(spark, monkeypatch, caplog, least):
    """Made-up memberships; every pass over the documents asks for the rates once."""
    draw, passes, rate = np.random.default_rng(3), [], mixing._rate
    members = draw.dirichlet([0.002, 0.004, 0.008, 0.016], 3000)  # most texts are surely of one domain
    rows = [(int(n), [float(x) for x in p]) for n, p in zip(draw.integers(1, 5000, 3000), members, strict=True)]
    table = spark.createDataFrame([*rows, (0, [0.25] * 4)], "n_tokens long, domains array<double>")
    monkeypatch.setattr(mixing, "_rate", lambda *a: passes.append(a) or rate(*a))
    targets = {"a": 0.3, "b": 0.3, "c": 0.2, "d": 0.2}
    rates = mixing.fit_rates(table, list("abcd"), targets, least)
    sums = table.agg(*[F.sum(F.col("n_tokens") * rates * F.col("domains")[i]) for i in range(4)]).first()
    assert np.allclose(np.array(sums) / sum(sums), list(targets.values()), atol=2e-3)
    assert len(passes) < 10 and not caplog.records and table.agg(F.min(rates)).first()[0] >= least


def test_targets_out_of_reach_are_reported(spark, caplog):
    table = spark.createDataFrame([(100, [1.0, 0.0]), (300, [0.5, 0.5])], "n_tokens long, domains array<double>")
    mixing.fit_rates(table, ["a", "b"], {"b": 1.0}, least=1.0)
    assert "off their targets" in caplog.text
