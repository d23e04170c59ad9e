"""Operators on pages, vectors and sources, and the pipeline over small made-up tables."""

import collections
import math
import random
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edgelytics.llm import components, mixing, packing, pages, similar_vectors


def test_article_text_of_marked_pages():
    page = (
        "<html><head><title>No</title></head><body class='has-sidebar'><nav>menu</nav><header>top</header>"
        "<main><h1>Title &amp; more</h1><p>One <b>two</b><br>three\n four<p>Five<script>var a = '</p>';</script>"
        "<!-- gone --><div class='ad big'>Buy <p>now</div><section id='comments'><article>Nice</article></section>"
        "<aside>side</aside><ul><li>six</ul></main><footer>end</footer>"
    )
    assert pages.text_blocks(page) == (True, ["Title & more", "One two three four", "Five", "six"])
    assert pages.text_blocks(None) == pages.text_blocks("") == (False, [])
    assert pages.text_blocks("a < b &lt; c <p unclosed") == (False, ["a < b < c <p unclosed"])


def test_names_never_hide_an_article():
    def text(page):
        return pages.text_blocks(page)[1]

    assert text("<article class='post has-sidebar'><p class='market-share'>One<p class='share'>Tweet</article>") == ["One"]
    assert text("<main class='sidebar'>One</main><div class='sidebar'>Two</div>") == ["One"]
    assert text("<div class='widget'><div id='banner'><article>One</article></div></div><div class='ad'>Buy</div>") == ["One"]
    assert text("<div id='comments'><div role='main'>One</div></div>") == ["One"]
    assert text("<article>One</article><div id='comments'><article>Nice</article></div>") == ["One"]


def test_quotes_and_comment_articles():
    """A quote inside an unquoted value is an ordinary character, and a reader's comment is not the article."""
    assert pages.text_blocks("<p class=it's>One</p><p class=it's>Two</p>") == (False, ["One", "Two"])
    assert pages.text_blocks('<a title="a > b" href = \'>\'>link</a> > <b x=>y</b>') == (False, ["link > y"])
    assert pages.text_blocks("<article>Text</article><article class=comment>Mine</article>") == (True, ["Text"])
    assert pages.text_blocks("<p>shown</p><!-- never closed <p>hidden</p>") == (False, ["shown"])
    assert pages.text_blocks("shown <!-- hidden") == (False, ["shown"])


def test_broken_markup_takes_linear_time():
    began = time.perf_counter()
    for piece in ("<a", "<a ", "<a =\"", "<a ='>", "<!--", "<", "<a b=\"'>", "<!x", "</a", "< a=\" >"):
        pages.text_blocks(piece * (1_000_000 // len(piece)))
        pages.text_blocks(piece * (1_000_000 // len(piece)) + ">")
    assert time.perf_counter() - began < 40


def test_pages_lose_what_neighbours_share(spark):
    plain = "<div>Site name</div><p>{}</p><div>All about us</div>"
    rows = [(i, f"https://a.example/x/{i}", plain.format(f"Story {i}")) for i in range(6)]
    rows += [(10, "https://b.example/x/1", plain.format("Alone")), (11, None, plain.format("Nowhere")), (12, "https://c.example/", None)]
    rows += [(20, "https://d.example/1", plain.format("Copy")), (21, "https://d.example/2", plain.format("Copy"))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.main_text(table).collect()}
    whole = "Site name\n{}\nAll about us"
    expected = {i: f"Story {i}" for i in range(6)} | {10: whole.format("Alone"), 11: whole.format("Nowhere"), 12: ""}
    assert found == expected | {20: whole.format("Copy"), 21: whole.format("Copy")}
    assert pages.main_text(table.limit(0)).count() == 0


def test_pages_with_a_marked_article_are_compared_too(spark):
    page = "<p>Site name</p><article><p>{}</p><p>A common saying</p></article><p>All about us</p><p>Visit {}</p>"
    rows = [(i, f"https://a.example/x/{i}", page.format(f"Story {i}", i)) for i in range(4)]
    rows += [(9, "https://b.example/x/1", page.format("Alone", 9))]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {i: f"Story {i}\nA common saying" for i in range(4)} | {9: "Alone\nA common saying"}
    assert {r.page_id: r.text for r in found} == texts
    assert {r.page_id: r.n_shared_lines for r in found} == {0: 3, 1: 3, 2: 3, 3: 3, 9: 0}


def test_common_lines_are_longest():
    left, right = pages.common_lines(list("abcbdab"), list("bdcaba"))
    assert len(left) == len(right) == 4
    assert ["abcbdab"[i] for i in left] == ["bdcaba"[j] for j in right]


@pytest.mark.parametrize("part", [similar_vectors.PART_ROWS, 60])
def test_vector_classes_equal_all_pairs(spark, monkeypatch, part):
    """Also where a shard has many more members than one graph may hold."""
    monkeypatch.setattr(similar_vectors, "PART_ROWS", part)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    points = [list(map(float, centres[i % 40] + rng.normal(size=16) * 0.12)) for i in range(300)]
    points += [points[0]] * 5
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 3, [None, *[1.0] * 15], []]
    rows = [(i, p, 1) for i, p in enumerate([*points, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in similar_vectors.similar_vectors(table).collect()}
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(points))
    for _ in range(30):
        label = np.array([label[row].min() for row in near])
    assert [found[i].n_links for i in range(len(points))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(points))] == label.tolist()
    for i in range(len(points), len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert similar_vectors.similar_vectors(table.limit(0)).count() == 0


def test_vectors_with_nulls_link_with_nothing(spark):
    """A hash of the entries skips nulls, so such a vector looks like the one without them."""
    rows = [(1, [1.0, 0.0, 0.5, 0.2]), (2, [None, 1.0, 0.0, 0.5, 0.2]), (3, [math.nan] * 4), (4, None), (5, [0.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors.similar_vectors(table).collect()}
    assert found == {i: (0, i, True) for i in range(1, 6)}


def test_large_group_over_many_shards_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "SHARD_ROWS", 50)
    monkeypatch.setattr(similar_vectors, "TASK_ROWS", 300)
    rng = np.random.default_rng(3)
    points = rng.normal(size=16) * 2 + rng.normal(size=(900, 16)) * 0.12
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert true.min() > 800
    found = similar_vectors.similar_vectors(table).toPandas().sort_values("vec_id")
    assert found.n_links.sum() >= 0.99 * true.sum()
    assert (found.n_links <= true).all() and (found.component_id == 0).all()


def test_partner_is_found_when_the_walk_misses_the_vector_itself(monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 16))
    points[1] = points[0] + rng.normal(size=16) * 0.01
    n = len(points)
    table = pa.table({
        "node": np.arange(n), "copies": np.ones(n, np.int64), "embedding": points.tolist(), "shard": [0] * n,
        "shards": [[0]] * n, "visits": pa.array([[]] * n, pa.list_(pa.int32())), "member": [True] * n, "asking": [True] * n,
        "neighbours": [[1], [0], *[[2 + (k + 1) % (n - 2)] for k in range(n - 2)]],
    })
    monkeypatch.setattr(similar_vectors, "walk", lambda points, graph, target, start, beam: np.full((len(target), beam), -1))
    found = similar_vectors.search_shard(table, 4, 0.95).to_pandas().set_index("node")
    assert found.links[[0, 1]].tolist() == [1, 1] and found.root[1] == 0


def test_low_recall_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "audited_recall", lambda *given: 0.5)
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id long, embedding array<double>")
    with pytest.raises(RuntimeError, match="50.0%"):
        similar_vectors.similar_vectors(table)


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (0, 1)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_packing_keeps_documents_whole_and_copies_apart(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["big", "big", "small", None]), i % 50, rng.randint(0, 90)) for i in range(400)]
    rows += [(1000, "big", 999, 350), (1001, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, cluster long, n_tokens int").fillna(0, ["n_tokens"])
    placed = packing.pack_documents(table, capacity=100, shard_rows=200).toPandas()
    assert placed.groupby("doc_id").n_tokens.sum().to_dict() == {r.doc_id: r.n_tokens for r in table.collect()}
    cluster = {r[0]: r[2] for r in rows}
    for _, group in placed[placed.n_tokens > 0].groupby("sequence"):
        group = group.sort_values("position")
        assert group.n_tokens.sum() <= 100
        assert (group.position == group.n_tokens.cumsum() - group.n_tokens).all()
        assert not group.doc_id.map(cluster).duplicated().any()
    assert packing.pack_documents(table.limit(0)).count() == 0


def test_no_open_sequence_would_have_been_tighter():
    """Replay all placements and look through every sequence for a better one."""
    rng = random.Random(6)
    rows = pd.DataFrame(
        [(i, rng.choice(["a", "a", "b", None]), rng.choice([i, i, i % 9]), rng.randint(1, 150)) for i in range(500)],
        columns=["doc_id", "source", "cluster", "n_tokens"],
    )
    cluster = rows.set_index("doc_id").cluster
    held: dict[str, list] = {}
    for piece in packing.pack_rows(rows, 100, "s").itertuples():
        own = cluster[piece.doc_id]

        def space(sequence):
            barred = any(cluster[p.doc_id] == own and p.doc_id != piece.doc_id for p in sequence)
            mine = sum(p.n_tokens for p in sequence if piece.source is not None and p.source == piece.source)
            left = 100 - sum(p.n_tokens for p in sequence)
            return left if left >= piece.n_tokens and not barred and 2 * mine <= 100 else 101

        tightest = min(map(space, held.values()), default=101)
        chosen = held.setdefault(piece.sequence, [])
        assert space(chosen) == (tightest if tightest <= 100 else 100)
        chosen.append(piece)


def test_tightest_compatible_sequence_wins():
    bins = packing.OpenSequences(10)
    assert [bins.place(n, -1, bit) for n, bit in ((7, 1), (6, 0), (3, 1), (3, 0))] == [(0, 0), (1, 0), (1, 6), (0, 7)]


def test_mixture_meets_its_targets(spark):
    rng = random.Random(6)
    sizes = {"a": 600, "b": 120, "c": 60, None: 90}
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows.append((9999, None, "nothing"))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = {r[0]: len(r[1].split()) if r[1] else 0 for r in rows}

    def tokens(frame):
        total = {}
        for r in frame.collect():
            total[r.source] = total.get(r.source, 0) + words[r.doc_id]
        return total

    before, after = tokens(table), tokens(mixing.mix_sources(table, max_repeats=3.0))
    passes = {s: after[s] / before[s] for s in sizes}
    assert abs(passes["a"] - 1) < 0.01 and abs(passes["c"] - 3) < 0.1
    assert after["nothing"] == 0
    flat = tokens(mixing.mix_sources(table, target_entropy=1.37, budget=4000))
    share = np.array([flat[s] / sum(flat.values()) for s in sizes])
    assert abs(-(share * np.log(share)).sum() - 1.37) < 0.02
    assert abs(sum(flat.values()) - 4000) < 130
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_mixture_reaches_low_entropies_or_says_so(spark):
    sizes = spark.createDataFrame([("a", 700), ("b", 200), ("c", 100)], "source string, tokens long")
    natural = mixing.exponent_statistics(sizes, [1.0])[1.0][0]
    for target in (0.1, natural - 0.2, natural, natural + 0.2):
        exponent = mixing.mixing_exponent(sizes, target_entropy=target)
        assert mixing.exponent_statistics(sizes, [exponent])[exponent][0] == pytest.approx(target, abs=1e-4)
    for target in (1.2, -0.1):
        with pytest.raises(ValueError, match="entropy"):
            mixing.mixing_exponent(sizes, target_entropy=target)


def test_mixture_replaces_clashing_columns(spark):
    rows = [(i, f"word {i}", "s", 7, "kept", "kept") for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int, blocks string, whole string")
    mixed = mixing.mix_sources(table)
    assert mixed.columns == ["doc_id", "text", "source", "blocks", "whole", "epoch", "block"]
    assert sorted((r.doc_id, r.epoch, r.blocks) for r in mixed.collect()) == [(i, 0, "kept") for i in range(5)]


def test_one_row_of_each_class_is_kept(spark, tmp_root):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcde", k=5)) for _ in range(500)]
    one, two, three, four = (" ".join(rng.choices(words, k=80)) for _ in range(4))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, three), (7, three), (5, three + " end"), (5, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, tmp_root)
    expected = [(1, one), (None, two), (5, three + " end"), (5, four)]
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(expected)
    left = corpus_pipeline.remove_repeats(spark, kept.withColumn("n_chars", F.length("text")), tmp_root)
    assert left.where(F.col("text").isin(one, two)).count() == 2


def test_pipeline_runs_on_odd_rows(spark, tmp_root):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcde", k=5)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(40)]
    rows = [(i, t, "xx", "s", 0) for i, t in enumerate([*texts, texts[0], None, ""])] + [(None, "lone text here", None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_root}/documents.parquet")
    placed = corpus_pipeline.run(spark, tmp_root).toPandas()
    assert set(placed.doc_id.dropna()) == set(range(40))
