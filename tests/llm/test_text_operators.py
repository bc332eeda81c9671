"""Text operators against plain Python on small made-up texts, odd rows included."""

import hashlib
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from minuteflow.llm import mixing, near_duplicates, packing, pseudonyms, quality_rules, repeats, toxicity

DOCS = "doc_id long, text string, source string, size long, rank string"
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeio" for c in "lmnrst"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a passage in many texts, and odd rows."""
    rng = random.Random(3)
    passage = sentence(rng, 60)
    base = [sentence(rng, rng.randint(5, 200)) for _ in range(60)]
    texts = base + base[:10] + [passage + "\n" + x for x in base[10:25]]
    for x in base[25:45]:
        words = x.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \t\n", "é" * 130, "a" * 5000, "one", "ONE", " ".join(["same"] * 300)]
    return [(i, t, rng.choice(["x", "x", "x", "y", "z", None]), 7, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def linked_groups(rows, width, percent):
    """Set sizes and smallest linked ids of made-up texts, by comparing all pairs."""
    sets = {}
    for i, t, *_ in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(t)]
        sets[i] = {tuple(w[j:j + width]) for j in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in range(9):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def found_groups(docs, width, percent):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, width, percent).collect()}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, nothing, rows, width, percent):
    assert found_groups(docs, width, percent) == linked_groups(rows, width, percent)
    assert near_duplicates.near_duplicates(nothing, width, percent).count() == 0


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_among_texts_that_share_phrases(spark, width, percent):
    """Pairs stay linked although each shares its phrases with many unlike texts."""
    rng = random.Random(8)
    phrases, texts = [sentence(rng, 7) for _ in range(12)], []
    for _ in range(250):
        text = " ".join([rng.choice(phrases), sentence(rng, 8), rng.choice(phrases)])
        texts += [text, text + " more"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert found_groups(made, width, percent) == linked_groups(rows, width, percent)


def test_keep_one_of_each_group(docs, rows):
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(60)) - ids == set() and not ids & set(range(60, 70))


def test_repeats_match_all_strings(docs, nothing, rows):
    seen, want = set(), {}
    for i, t, *_ in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            piece = data[s:s + 100]
            if piece in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(x for x, g in zip(data, gone) if not g)
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        want[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert found == want
    assert repeats.remove_repeats(nothing).count() == 0


def test_rows_that_repeat_an_id(spark):
    """Each row counts as a document of its own, and none is multiplied."""
    rng = random.Random(5)
    long, other, third = (sentence(rng, 60) for _ in range(3))
    docs = spark.createDataFrame([(-3, long, "x"), (-3, long, "x"), (4, long + other, "x"), (4, third, "x"), (4, None, None)],
                                 "doc_id long, text string, source string")
    found = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    size = len(long)
    assert found == sorted([(-3, size, 0), (-3, size, size), (4, len(long + other), size), (4, len(third), 0), (4, 0, 0)])
    groups = sorted((r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect())
    assert groups == [(-3, -3)] * 2 + [(4, 4)] * 3
    mixed = mixing.mixed_documents(docs).collect()
    assert 5 > len(mixed) > 0 and {r.text[:9] for r in mixed} <= {long[:9], third[:9]}


def test_quality_measures(docs, nothing, rows):
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, t, *_ in rows:
        w = words_of(t)
        runs = [tuple(w[j:j + 5]) for j in range(len(w) - 4)]
        twice = {j + k for j, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
        lines = [x for x in (t or "").split("\n") if words_of(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(w) < 10 or 100 * len(twice) > 20 * len(w))
    assert quality_rules.judge(nothing).count() == 0


def test_quality_lines(spark):
    good = "A plain sentence that says something about nothing much at all."
    lines = [good, "Home | News | Sport | Weather | Contact | About us", "All rights reserved.", "BUY NOW AND SAVE A LOT OF MONEY!!! TODAY!!!",
             "th&&& wor*** on### tiger$$$ lamp%%%."]
    made = spark.createDataFrame([(1, "\n".join([good, good.upper()])), (2, "\n".join([good] * 1 + lines[1:3])), (3, "\n".join(lines[1:]))],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in quality_rules.judge(made).collect()}
    assert found[2].clean_text == good and found[1].clean_text == good
    assert found[3].clean_text == "" and not found[3].kept


def test_quality_of_lines_with_boilerplate_phrases(spark):
    """A phrase fails a short line, not a whole article on one line, and only as words of its own."""
    rng = random.Random(9)
    article = " ".join(sentence(rng, 12) for _ in range(300))
    good = [article + " She ate a cookie. " + article, "They wrote a blog in Spanish and chose a design in blue for it.",
            "You can spread more butter on the bread if you like it that way."]
    bad = ["We use cookies to improve this site for you and for others.", "Unsubscribe from our newsletters at any time you want to.",
           " ".join(["Subscribe to the newsletter, accept all cookies and read more."] * 20)]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    found = {r.line: r.good for r in lines.select("line", quality_rules.good_line(F.col("line")).alias("good")).collect()}
    assert [found[x] for x in good + bad] == [True] * 3 + [False] * 3


def test_quality_keeps_ordinary_texts(spark):
    """Wrapped prose, other scripts, a poem and texts about cookies and JavaScript stay; lists of words and notices go."""
    prose = ("The old harbour was built by the town in the last years of the century, when ships from the north still brought "
             "timber and salt. It silted up within two generations, and today only the outer wall can be seen at low tide. "
             "Visitors who walk along it in the morning often meet fishermen, who still use the stones to dry their nets.")
    clean = [textwrap.fill(prose, w) for w in (40, 50, 60, 72, 80)] + [
        "यह पुराना बंदरगाह शहर ने पिछली शताब्दी के अंतिम वर्षों में बनाया था। आज केवल बाहरी दीवार दिखाई देती है।",
        "这 座 旧 港 口 是 城 镇 在 上 个 世 纪 末 建 造 的 。 当 时 北 方 的 船 只 仍 然 运 来 木 材 和 盐 。",
        "Cream the butter and sugar, then fold in the flour.\nBake the cookies for twelve minutes.\nLet the cookies cool on a rack.",
        "JavaScript is a language for web pages.\nMost browsers can run JavaScript without any add-on.",
        "The road was long and white,\nThe hills were low and brown,\nAnd nobody came that night\nTo take the lanterns down",
        prose * 400]
    junk = ["Home | About | Contact | Login | Register | Help | Terms\nNews | Sport | Weather | Travel | Money | Culture | More",
            "cheap flights hotel deals car rental insurance loans credit casino poker online best price offers",
            "We use cookies to improve your visit.\nAccept all cookies or read our privacy policy.\nAll rights reserved."]
    rows = [(i, t) for i, t in enumerate(clean[:-1] + junk)] + [(0, clean[0])]  # an id may repeat
    found = [(r.doc_id, r.kept) for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found) == sorted([(i, i < len(clean) - 1) for i in range(len(rows) - 1)] + [(0, True)])
    line = spark.createDataFrame([(clean[-1],)], "line string")
    assert line.select(quality_rules.good_line(F.col("line"))).first()[0]


def test_mix_reaches_targets(docs, nothing, rows):
    found = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert set(found) == {r[0] for r in rows}
    sizes = {s: sum(len(words_of(t)) for _, t, x, *_ in rows if x == s) for s in ("x", "y", "z", None)}
    weight = {"x": 1, "y": 2, "z": 3, None: 1}
    capped, target = set(), {}
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[k] for k in sizes if k not in capped) for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for s in sizes:
        own = [found[i] for i, _, x, *_ in rows if x == s]
        assert all(abs(r.target - target[s]) < 1e-6 and r.source_size == sizes[s] for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= 0.05 * target[s] + 20
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    assert mixing.mix(nothing).count() == 0
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert sum(len(words_of(r.text)) for r in out.collect()) == sum(r.taken for r in found.values())


def test_mix_keeps_small_sources(spark):
    """Sources of 20 words and of one word among 190,000 reach three times their size like any other."""
    sources = [(f"s{i:02}", 500) for i in range(19) for _ in range(20)] + [("t-small", 4)] * 5 + [("u-tiny", 1)]
    docs = spark.createDataFrame([(i, "word " * n, s) for i, (s, n) in enumerate(sources)], "doc_id long, text string, source string")
    taken = {r.source: r for r in mixing.mix(docs).join(docs, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max(F.col("taken") / F.col("size")).alias("times")).collect()}
    assert taken["t-small"].taken == 60 and taken["u-tiny"].taken == 3
    assert all(abs(r.taken - r.target) <= 1 and r.times <= 3 for r in taken.values())


def test_packing(docs, nothing, rows):
    found = packing.pack(docs, capacity=128).collect()
    size = {i: len(words_of(t)) for i, t, *_ in rows}
    text = {i: " ".join(words_of(t)).lower() for i, t, *_ in rows}
    taken, bins = dict.fromkeys(size, 0), {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert r.first_word == taken[r.doc_id]
        taken[r.doc_id] += r.n_words
        assert (r.bin_id is None) == (r.n_words == 0)
        if r.bin_id:
            bins.setdefault(r.bin_id, []).append(r)
    assert taken == size
    for held in bins.values():
        held.sort(key=lambda r: r.bin_start)
        ends = [r.bin_start + r.n_words for r in held]
        assert ends[-1] <= 128 and [r.bin_start for r in held] == [0, *ends[:-1]]
        assert len({text[r.doc_id] for r in held}) == len(held)
    assert packing.pack(nothing).count() == 0


def test_packed_texts(docs, nothing, rows):
    """Pieces put together give back every row's text, copies of a row and rows that share an id included."""
    again = docs.union(docs.where("doc_id < 9")).union(docs.where("doc_id = 3").withColumn("text", F.lit("cut short")))
    want = [(i, (t or "").rstrip(" \t\n")) for i, t, *_ in rows + rows[:9]] + [(3, "cut short")]
    parts = {}
    for r in sorted(packing.pack_texts(again, capacity=128).collect(), key=lambda r: r.piece):
        assert len(words_of(r.text)) == r.n_words
        parts[r.doc_id, r.copy] = parts.get((r.doc_id, r.copy), "") + (r.text or "")
    assert sorted((i, t) for (i, _), t in parts.items()) == sorted(want)
    assert parts[3, 1] == parts[3, 2] and parts[3, 3] == "cut short"
    assert packing.pack_texts(nothing).count() == 0


def test_pipeline_returns_pseudonymised_texts(spark):
    # The telephone number is made up.
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, sentence(rng, 40) + " Call +1 (212) 555-0100 now.", "xy"[i % 2]) for i in range(40)],
                                 "doc_id long, text string, source string")
    for stage in (corpus_pipeline.replace_personal_data, corpus_pipeline.mix_sources, corpus_pipeline.pack_sequences):
        docs = stage(spark, docs, "")
    texts = [r.text for r in docs.collect()]
    assert any("Call +1 (" in t for t in texts) and not any("555-0100" in t for t in texts)


def test_packing_parts_near_copies_only(spark):
    """Near copies never share a sequence, and short unrelated texts fill theirs."""
    rng = random.Random(6)
    texts = [sentence(rng, 10) for _ in range(3000)]
    near = [sentence(rng, 60) for _ in range(40)]
    texts += near + [t + " more" for t in near]
    docs = spark.createDataFrame([(i, t, "xxy"[i % 3]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    place = {r.doc_id: r.bin_id for r in packing.pack(docs).collect()}
    assert all(place[3000 + i] != place[3040 + i] for i in range(40))
    assert len(set(place.values())) <= 1.2 * sum(len(words_of(t)) for t in texts) / packing.CAPACITY + 1


def test_best_fit_takes_tightest_compatible_bin():
    # Rooms after three pieces: 30, 40, 50 of 100.  20 fits the first best; with a conflict there, the second.
    assert packing.pack_bins([70, 60, 50, 20], [0, 1, 2, 3], [0, 1, 2, 3], 100) == [0, 1, 2, 0]
    assert packing.pack_bins([70, 60, 50, 20], [0, 1, 2, 3], [0, 1, 2, 0], 100) == [0, 1, 2, 1]
    assert packing.pack_bins([70, 60, 20], [5, 5, 5], [0, 1, 2], 100) == [0, 1, 2]


def test_pseudonyms(spark):
    # All numbers, addresses and keys are made up.
    values = ["4000001234567899", "4000-0012-3456-7899", "+1 (212) 555-0100", "123-45-6789", "10.20.30.40", "2031-02-28", "ann.b7@mail.example.com"]
    kept = ["4000001234567890", "000-12-3456", "300.1.1.1", "2031-02-30", "version 4.0.", "12345678901234567890", "x", "", None]
    texts = [f"Before {v}, after {v}." for v in values] + kept
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in pseudonyms.pseudonymise(docs).orderBy("doc_id").collect()]
    assert found[len(values):] == kept
    for value, text in zip(values, found):
        first, second = re.fullmatch(r"Before (.*), after (.*)\.", text).groups()
        assert first == second != value
        shape = lambda x: re.sub("[a-z]", "a", re.sub("[0-9]+" if "." in x else "[0-9]", "9", x))
        assert shape(first) == shape(value)
    assert found[0].replace(" ", "")[6:22] == found[1].replace("-", "").replace(" ", "")[6:22]
    other = pseudonyms.pseudonymise(docs, "another key").orderBy("doc_id").first().text
    assert other != found[0]


def test_pseudonyms_of_usual_spellings(spark):
    # All numbers, dates and secrets are made up.
    same = [["555-123-4567", "(555) 123-4567", "+1 555 123 4567", "555.123.4567"], ["+44 20 7946 0958", "+442079460958"],
            ["3782 822463 10005", "378282246310005"], ["1999-12-31", "12/31/1999", "31.12.1999"]]
    alone = ["(212) 555-0143", "30/11/1998", "7/4/1976", "1999/12/31", 'TOKEN = "aB3dE5gH"', "Password=x7Yz9"]
    values = [v for group in same for v in group] + alone
    docs = spark.createDataFrame([(i, f"On {v} again") for i, v in enumerate(values)] + [(99, "At 1999-12-31T08:00 sharp"), (100, "37 and 45/45/1999")],
                                 "doc_id long, text string")
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs).collect()}
    new = {v: found[i][3:-6] for i, v in enumerate(values)}
    shape = lambda x: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", x)))
    assert all(new[v] != v and (v == "7/4/1976" or shape(new[v]) == shape(v)) for v in values), new
    digits = lambda v: re.sub("[^0-9]", "", new[v])[-10:]
    assert all(len({digits(v) for v in group}) == 1 for group in same[:3])
    year, month, day = new["1999-12-31"].split("-")
    assert new["12/31/1999"] == f"{month}/{day}/{year}" and new["31.12.1999"] == f"{day}.{month}.{year}"
    assert int(new["30/11/1998"][:2]) > 12 >= int(new["30/11/1998"][3:5])
    assert found[99] == f"At {new['1999-12-31']}T08:00 sharp" and found[100] == "37 and 45/45/1999"
    assert new['TOKEN = "aB3dE5gH"'].startswith('TOKEN = "') and new["Password=x7Yz9"].startswith("Password=")


def test_pseudonyms_of_secrets_accounts_and_addresses(spark):
    # All secrets, accounts, addresses and dates are made up.
    values = ['TOKEN="aB3dE5gH"', "token: aB3dE5gH9", "password: hunter22x", "api_key = 77ab88cd99ef", "GITHUB_TOKEN='q1'", "password=" + "Ab1" * 60,
              "31 December 1999", "December 31, 1999", "3 Mar 2031", "12/31/99", "31.12.99", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432",
              "2001:db8:0:0:0:0:0:1a", "2001:db8::1", "fe80::1ff:fe23:4567:890a"]
    kept = ["Your password: choose a long one.", "token = next(tokens)", "A token: the smallest unit.", "DE89 3704 0044 0532 0130 01", "std::vector at 12:30:45",
            "45 December 1999", "99/99/99", "May 2031 and 12 Monkeys 1995", "dead::beef"]
    docs = spark.createDataFrame([(i, f"On {v} again") for i, v in enumerate(values)] + [(100 + i, t) for i, t in enumerate(kept)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs).collect()}
    assert [found[100 + i] for i in range(len(kept))] == kept
    new = {v: found[i][3:-6] for i, v in enumerate(values)}
    assert not [v for v in values if new[v] == v]
    shape = lambda x: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", x)))
    named = ("31 December 1999", "December 31, 1999", "3 Mar 2031")
    assert all(shape(new[v]) == shape(v) for v in values if v not in named and "::" not in v and ":0:" not in v), new
    month, day, year = new["12/31/99"].split("/")
    assert new["31.12.99"] == f"{day}.{month}.{year}"
    number, name, full_year = new["31 December 1999"].split()
    assert (int(number), full_year[2:]) == (int(day), year) and new["December 31, 1999"] == f"{name} {number}, {full_year}"
    for v in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"):
        x = new[v].replace(" ", "")
        assert x[:2] == v[:2] and int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97 == 1


def test_mail_pseudonyms_keep_people_apart(spark):
    """All two-letter mailboxes of one domain get different pseudonyms in one other domain."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    boxes = [a + b for a in letters for b in letters]
    docs = spark.createDataFrame([(i, f"{b}@example.org") for i, b in enumerate(boxes)], "doc_id long, text string")
    found = [r.text.split("@") for r in pseudonyms.pseudonymise(docs).collect()]
    assert {m for m, _ in found} == set(boxes) and len({d for _, d in found}) == 1 and found[0][1] != "example.org"


def test_pseudonyms_of_no_and_very_long_texts(spark):
    """Empty tables and clashing columns work, and a long text is treated to its end (the number is made up)."""
    docs = spark.createDataFrame([(1, "word " * 300_000 + "123-45-6789", "a", "b")] * 2, "doc_id long, text string, found string, x string")
    first, second = pseudonyms.pseudonymise(docs).collect()
    assert first == second and first.text[:1_500_000] == "word " * 300_000 and first.text[-11:] != "123-45-6789" and (first.found, first.x) == ("a", "b")
    assert pseudonyms.pseudonymise(docs.limit(0)).count() == 0


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(35).select(pseudonyms.feistel("k", "t", F.col("id") % 5, F.floor(F.col("id") / 5), 5, 7).alias("p"))
    assert {(r.p.l, r.p.r) for r in pairs.collect()} == {(a, b) for a in range(5) for b in range(7)}


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 40) + (" You " + rng.choice(["nastyword", "vileword"]) + "!" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(1500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(9001, None, ""), (9002, "", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    held = [r[0] for r in spark.range(1500).where(toxicity.held_out(F.col("id"))).collect()]
    assert len(score) == 1502 and 0 <= score[9001] == score[9002] < 0.7
    assert sum((score[i] >= 0.7) == (i % 4 == 0) for i in held) / len(held) > 0.98
    clean = toxicity.drop_toxic(docs, labels)
    assert clean.columns == docs.columns and {9001, 9002} <= {r.doc_id for r in clean.collect()}
    assert toxicity.drop_toxic(docs.limit(0), labels.limit(0)).count() == 0


def test_seats_equal_a_plain_highest_quotient_loop(spark):
    """Also where one large row wins all seats from many small ones."""
    rng = random.Random(8)
    groups = [([300] + [11] * 63, 12), ([5], 7), ([0, 3], 2)] + [([rng.randint(0, 10 ** rng.randint(1, 5)) for _ in range(rng.randint(1, 30))] + [1], rng.randint(1, 90))
                                                              for _ in range(40)]
    rows = [(g, i, v, total) for g, (votes, total) in enumerate(groups) for i, v in enumerate(votes)]
    votes = spark.createDataFrame(rows, "g int, i int, v long, total int")
    found = {(r.g, r.i): r.seats for r in mixing.apportion(votes, ["g"], ["i"], "v", F.col("total")).collect()}
    expected = {}
    for g, (votes, total) in enumerate(groups):
        won = [0] * len(votes)
        for _ in range(total):
            i = max(range(len(votes)), key=lambda k: (votes[k] / (2 * won[k] + 1), -k))
            won[i] += 1
        expected |= {(g, i): n for i, n in enumerate(won) if n}
    assert found == expected


def test_best_fit_equals_a_plain_search():
    """Every piece goes to a bin with the least room that fits and holds neither its source's nor its cluster's bit."""
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randint(1, 40)
        sizes = sorted((rng.randint(1, 60) for _ in range(n)), reverse=True)
        sources, clusters = ([rng.choice([-1, 0, 1, 2, 3]) for _ in range(n)] for _ in range(2))
        bins = []
        for i, found in enumerate(packing.pack_bins(sizes, sources, clusters, 60)):
            fits = [60 - sum(sizes[j] for j in b) for b in bins
                    if sum(sizes[j] for j in b) + sizes[i] <= 60
                    and not any(sources[i] == sources[j] >= 0 or clusters[i] == clusters[j] >= 0 for j in b)]
            if found == len(bins):
                assert not fits
                bins.append([])
            else:
                assert 60 - sum(sizes[j] for j in bins[found]) == min(fits)
            bins[found].append(i)
