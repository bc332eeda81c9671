"""Conversation repair, periodic runs and quality scores against plain Python on small made-up inputs."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from minuteflow.llm import conversations, periodic_runs, quality_score

NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NAMES = {"s": "system", "u": "user", "a": "assistant"}
TURNS = "conv_id long, turn long, role string, text string, audit string, report int"


def plain_edits(symbols):
    """Least (cost, initials) of one conversation, turn by turn."""
    def with_inserts(togo):
        for _ in range(6):
            for state, roles in NEXT.items():
                togo[state] = min([togo[state]] + [(togo[to][0] + 5, "I" + togo[to][1]) for r, to in roles.items() if r != "s"])
        return togo
    togo = with_inserts([(0, ""), (999, ""), (999, ""), (0, "")])
    for c in reversed(symbols):
        options = []
        for state, roles in NEXT.items():
            found = [(togo[state][0] + 2, "D" + togo[state][1])]
            if c != "x":
                extra = 5 if c in "SUA=" else 0
                found += [(togo[to][0] + extra, "K" + togo[to][1]) for r, to in roles.items() if r == c.lower()]
                found += [(togo[to][0] + extra + 1, "R" + togo[to][1]) for r, to in roles.items() if r != "s"]
            options.append(min(found))
        togo = with_inserts(options)
    return togo[0]


def runs_of(symbols):
    return tuple((k, len(list(g))) for k, g in itertools.groupby(symbols))


def test_cheapest_edits_match_a_turn_by_turn_search():
    rng = random.Random(2)
    for n in range(4):
        for symbols in itertools.product("suaxSUA-=", repeat=n):
            assert conversations.cheapest_edits(runs_of(symbols)) == plain_edits(symbols)
    for _ in range(3000):
        symbols = "".join(rng.choice("suaxSUA-=uaua") * rng.choice([1, 1, 2, 40]) for _ in range(rng.randint(0, 10)))
        assert conversations.cheapest_edits(runs_of(symbols)) == plain_edits(symbols)


def plain_repair(turns):
    """The report of one conversation's (turn, role, text) rows, all distinct in order."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, symbols, seen = [], "", set()
    for _, role, text in turns:
        solid = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not solid else "d" if (role, text) in seen else "t" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        known = role[:1] if role[:1] in ("s", "u", "a") else "-"
        symbols += "x" if fault in ("b", "d") else known.upper().replace("-", "=") if fault == "t" else known
    cost, audit = plain_edits(symbols)
    out, state, left = [], 0, iter(turns)
    for edit in audit:
        if edit != "I":
            _, role, text = next(left)
        if edit == "D":
            continue
        filler = next(r for r in NEXT[state] if r != "s")
        out.append({"K": f"{role}:{text}", "R": f"{NAMES[filler]}:{text}", "I": f"{NAMES[filler]}:"}[edit])
        state = NEXT[state][role[0] if edit == "K" else filler]
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"),
            faults.count("t"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repair_matches_plain_python(spark):
    rng = random.Random(5)
    # Made-up chat turns with every fault, nulls in all columns and one conversation with most of the rows.
    texts = ["Hello there.", "Is it so?", "no end", "", " \n\t", None, "Ünïcode. ", "long " * 3000 + "!"]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    rows = []
    for conv in [*range(40), None, 99]:
        for turn in range(600 if conv == 99 else rng.randint(1, 9)):
            if rng.random() < 0.9:
                text = rng.choice(texts) if rng.random() < 0.6 else f"Turn {turn} is here."
                row = (conv, turn if rng.random() < 0.95 else None, rng.choice(roles), text, "extra", 1)
                rows += [row] * rng.choice([1, 1, 1, 2])
    known = spark.createDataFrame([(i,) for i in [*range(45), 3]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair(spark.createDataFrame(rows, TURNS).repartition(4), known).collect()}
    want = {c: plain_repair([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows} | set(range(45))}
    assert got == want
    assert got[44] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversations.repair(spark.createDataFrame([], TURNS)).count() == 0


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic_words(rng, n):
    """Words of which some stretches repeat, also with smaller repeats inside a period."""
    k = rng.choice([1, 2, 3, 50])
    words = [rng.randrange(k) for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n > 10 else 0):
        a, b = sorted(rng.sample(range(n), 2))
        p = rng.randint(1, max(1, (n - a) // 4))
        inner = rng.randint(1, max(1, p // 3))
        period = [rng.randrange(k) if rng.random() < 0.2 else i % inner for i in range(p)]
        words[a:b] = [period[i % p] for i in range(b - a)]
    return words


def test_runs_match_every_lag_of_every_text():
    rng = random.Random(1)
    for _ in range(1500):
        words = periodic_words(rng, rng.randint(0, 300))
        assert [tuple(r) for r in periodic_runs.runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_periodic_runs_of_documents(spark):
    rng = random.Random(4)
    texts = [" ".join(map(str, periodic_words(rng, rng.randint(0, 200)))) for _ in range(60)]
    texts += [None, "", " \n ", "a " * 3_000, "é b\tc\n" * 5, texts[0]]
    rows = [(i % 60 if i != 3 else None, t, "extra", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")

    def expected(text):
        words = (text or "").encode().split()
        runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        return tuple(runs), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()

    got = [(r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.find_runs(docs).collect()]
    want = [(r[0], *expected(r[1])) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    report = {r.collapsed_sha256: r for r in periodic_runs.summarise(docs.where("text like 'a a %'")).collect()}
    row = report[hashlib.sha256(b"a").hexdigest()]
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 3_000, 1, 3_000_000)
    assert row.runs_sha256 == hashlib.sha256(b"0,3000,1\n").hexdigest()
    assert periodic_runs.summarise(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def graded(spark):
    """Made-up documents: ordinary sentences are good, tables of links and strings of signs are not."""
    rng = random.Random(9)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ["n", "r", "st", "m"]]
    rows = []
    for i in range(900):
        good = i % 4 > 0
        text = [rng.choice(words) for _ in range(rng.randint(8, 150))]
        if good:
            text = [w + "." if rng.random() < 0.1 else w for w in text]
        else:
            text = [w + rng.choice([" |", "###", "$$$"]) for w in text]
        rows.append((i, " ".join(text), int(good), rng.choice([0.0, 9.9])))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")


def test_quality_of_documents_kept_from_training(spark, graded):
    model = quality_score.fit(graded, graded.select("doc_id", "quality"))
    unseen = graded.where(quality_score.held_out(graded.doc_id))
    truth = {r.doc_id: r.quality for r in unseen.collect()}
    scores = {r.doc_id: r.score for r in quality_score.score(unseen, model).collect()}
    assert len(truth) > 200
    assert np.mean([(scores[i] >= 0.5) == (q == 1) for i, q in truth.items()]) > 0.97
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x " * 200_000), (2, "\n")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_score.score(odd, model).collect())
    assert quality_score.score(odd, model).count() == 4
    assert quality_score.score(odd.limit(0), model).count() == 0


def test_quality_without_usable_labels(spark, graded):
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    model = quality_score.fit(graded, labels)
    assert {r.score for r in quality_score.score(graded.limit(5), model).collect()} == {0.5}
