"""Page, archive and vector operators: held-out accuracy, exact round trips, brute force."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from minuteflow.llm import main_text, nearest, warc
from minuteflow.llm.page_examples import MARK, example_pages


def test_main_text_on_unseen_pages():
    model = main_text.train(example_pages())
    wrong = total = 0
    for page in example_pages(60, seed=77):
        nodes, texts = main_text.parse(page)
        p, _ = main_text.marginals(nodes, model)
        wrong += sum((p[i] > 0.5) != (MARK in nodes[i].attributes) for i, _ in texts)
        total += len(texts)
    assert wrong <= 0.01 * total


def test_marginals_match_enumeration():
    nodes, _ = main_text.parse("<div><p>a</p><p>b</p></div>")
    own, pair = [0.3, -0.2, 1.0, -1.5], (0.7, 0.4)
    total, share = 0.0, np.zeros(4)
    for state in np.ndindex(2, 2, 2, 2):
        x = sum(w for w, s in zip(own, state) if s)
        x += sum(pair[0] * (state[i] and state[n.parent]) + pair[1] * (not state[i] and not state[n.parent]) for i, n in enumerate(nodes) if i)
        total += np.exp(x)
        share += np.exp(x) * np.array(state)
    assert np.allclose(main_text.marginals(nodes, ({}, pair), own)[0], share / total)


def test_main_text_of_small_pages(spark):
    page = ("<html><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First\n  line<br>goes on here. <b>Bold</b>"
            "<p>Second <script>x('<p>')</script>paragraph of it.</p></article><footer>&copy; us</footer></body></html>")
    rows = [(1, "u", page, 5), (2, None, None, 5), (3, "u", "", 5), (4, "u", "<", 5)]
    found = {r.page_id: r for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")).collect()}
    assert found[1].text == "A & B\n\nFirst line goes on here. Bold\n\nSecond paragraph of it."
    assert found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and len(found) == 4


STORY = "The council met on Monday to discuss the new bridge. Work starts in May, and it will take two years."


@pytest.fixture(scope="module")
def page_model():
    return main_text.train(example_pages())


def test_article_of_plain_divs(page_model):
    """Class names that no example page has, and no telling tags."""
    story = "".join(f"<div class='k2'>{STORY} Part {i}.</div>" for i in range(3))
    expected = "\n\n".join(f"{STORY} Part {i}." for i in range(3))
    menu = "<div class='q1'><a href=/>Home</a> <a href=/n>News</a> <a href=/s>Sport</a></div>"
    for page in (story, f"<div class='zz'>{story}</div>", f"{menu}<div class='zz'>{story}</div><div class='f4'>&copy; 2031 Example</div>"):
        assert main_text.main_text(f"<html><body>{page}</body></html>", page_model) == expected


def test_links_listed_in_an_article_stay(page_model):
    sources = "<ul><li><a href='/a'>First source</a></li><li><a href='/b'>Second source</a></li></ul>"
    page = f"<nav>{sources.replace('source', 'menu')}</nav><article><p>{STORY}</p>{sources}<p>{STORY}</p></article>"
    assert main_text.main_text(page, page_model) == "\n\n".join([STORY, "First source", "Second source", STORY])


def test_hidden_text_is_left_out(page_model):
    page = (f"<article><p>{STORY}</p><p style='color: red; display: none'>Gone.</p><div hidden><p>Gone too.</p></div>"
            f"<p class='hidden-not'>Seen <span style=\"display:none\">not <span>this</span> </span>well, as the style is plain here.</p>"
            f"<p class='a hidden b'>{STORY}</p></article>")
    assert main_text.main_text(page, page_model) == "\n\n".join([STORY, "Seen well, as the style is plain here.", STORY])


@pytest.mark.parametrize("page", ["<div>" * 90_000 + "</p>" * 90_000, '<a b="' * 170_000, "<a '>'" * 170_000, "<!--" * 250_000, "<" * 1_000_000,
                                  "<li><ul>" + "<x>" * 90_000 + "<li></li>" * 90_000, "<script>" + "</script" * 120_000, "word " * 200_000])
def test_broken_pages_take_time_with_their_length(page, page_model):
    """Made-up markup of about 1 MB that a parser looking back or ahead for every tag would need minutes for."""
    start = time.monotonic()
    main_text.main_text(page, page_model)
    assert time.monotonic() - start < 20


def test_main_text_of_no_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{STORY}</p>", "x")] * 2 + [(None, None, f"<p>{STORY}</p>", "x")],
                                  "page_id long, url string, html string, text string")
    assert [r.text for r in main_text.extract(pages).collect()] == [STORY] * 3
    assert main_text.extract(pages.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "é" * 50_000, "<p>one</p>"]
    rows = [(i, "http://a.example/\r\nX: y" if i == 1 else None, h, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(2)
    archives = warc.write_archives(warc.page_records(pages), str(tmp_path / "archives"))
    for split in (37, 1 << 20):
        found = {r.record_id: r for r in warc.read_archives(archives, split).collect()}
        assert len(found) == len(html)
        for i, h in enumerate(html):
            r, data = found[f"urn:page:{i}"], (h or "").encode()
            first = next(j for j, x in enumerate(html) if (x or "") == (h or ""))
            assert (r.payload_bytes, r.payload_digest) == (len(data), warc.sha1_base32(data))
            assert r.refers_to == (None if first == i else f"urn:page:{first}")
            assert r.payload is None if first != i else bytes(r.payload) == data
    assert warc.page_records(pages.limit(0)).count() == 0


def test_archived_rows_that_repeat_an_id(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "c")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    found = sorted((r.record_id, r.payload, r.refers_to) for r in warc.page_records(pages).collect())
    assert found == [("urn:page:", "c", None), ("urn:page:1", "a", None), *[("urn:page:2", "a", "urn:page:1")] * 2, ("urn:page:2", "b", None)]


def test_magic_number_inside_a_record_is_no_record():
    import io

    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    records = [warc.encode_record(f"r{i}", None, bytes([31, 139, 8]) * 40, None, "d") for i in range(3)]
    data = b"".join(records)
    ends = range(0, len(data) + 1, 50)
    found = [x for a in ends for x in warc.members(File(data), a, min(a + 50, len(data)))]
    assert [warc.decode_record(x)[0] for x in found] == ["r0", "r1", "r2"]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 24)) + 2 * rng.normal(size=(8, 24))[rng.integers(0, 8, 1500)]
    x[7:12] = x[6]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(2000, None, 1), (2020, [0.0] * 24, 1), (2040, [float("nan")] * 24, 1), (2060, [None] + [1.0] * 23, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in nearest.search(vectors, lambda i: i % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, got in found.items():
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score, kind="stable")[:20]) & {v for v, _ in got})
        assert len(got) == 20 and all(abs(s - x[v] @ x[q]) < 1e-9 for v, s in got)
        assert got == sorted(got, key=lambda g: (-g[1], g[0]))
    assert hits >= 0.9 * 20 * len(found)
    few = nearest.search(vectors.where(F.col("vec_id") < 6), lambda i: i == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4, 5]
    assert nearest.search(vectors.limit(0), lambda i: i == 0).count() == 0


@pytest.mark.parametrize("spread", ["one long", "all lengths"])
def test_nearest_neighbours_of_uneven_lengths(spark, spread):
    """Neither long vectors nor a single overlong row hide the neighbours of the others."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if spread == "one long":
        x[7] *= 10
    else:
        x *= np.exp(0.5 * rng.normal(size=(6000, 1)))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, [1.0] * 65)]
    found = {}
    for r in nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == set(range(0, 6000, 50))
    score = x[::50] @ x.T
    score[np.arange(120), np.arange(0, 6000, 50)] = -np.inf
    shares = [len(set(np.argsort(-s)[:20]) & found[50 * i]) / 20 for i, s in enumerate(score)]
    assert np.mean(shares) >= 0.95 and min(shares) >= 0.5
