"""The training-data operators on small made-up rows, against plain Python versions of their rules.

The rows hold nulls, empty and repeated texts, odd white space and columns named like results.
"""

import collections
import math
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickhouse.llm import html, mixing, neardup, ngrams, passages, pieces, quality, secrets, suffixes, topk
from tickhouse.llm.queries import read_model
from tickhouse.llm.repeats import Units

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, label string, a string, size string"


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "is", *("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(150))]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = text(60)
    base = text(120).split()
    near = [" ".join(w if rng.random() > 0.03 else "x" + w for w in base) for _ in range(12)]
    out = [None, "", " \t\n ", "one", "one", "a a a a a a a a", "\x0b mixed space \r\n lines\nlines\nlines ", text(80), text(400)]
    out += [text(30) + "\n" + passage + " " + text(20), passage, text(9) + "\t" + passage.upper(), text(50) + " " + passage, *near, near[0], "日本 語 " * 40]
    return dict(enumerate(out, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, (None, "s1", "s2")[i % 3], "x", "y", "z", "w") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_counts_match_a_plain_count(docs, texts):
    for r in quality.quality_report(docs).collect():
        text, w = texts[r.row.doc_id] or "", words(texts[r.row.doc_id])
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {j for i, g in enumerate(zip(w, w[1:], w[2:])) if windows[g] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.n_dup_lines == len(lines) - len(set(lines))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_the_stop_word_rule_only_judges_languages_with_a_list(spark):
    russian = "Вечером старый рыбак вернулся в деревню и рассказал детям что море было тихим а ветер с юга принёс тепло"
    hungarian = "Este az öreg halász visszatért faluba, gyerekeknek mesélte tenger csendes volt, déli szél meleget hozott"
    junk = "lorem ipsum dolor amet elit sed tempor magna aliqua enim minim veniam quis nostrud"
    rows = [("ru", russian), ("hu", hungarian), (None, hungarian), ("en-GB", junk)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    failed = {(r.row.lang, "no_stop_words" in r.failed) for r in quality.quality_report(docs).collect()}
    assert failed == {("ru", False), ("hu", False), (None, False), ("en-GB", True)}


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials for this test.
    token = "q7Zr2xLw9Kp4Vt8Ny3Bd6Hs1"
    rows = [(1, f'say é token = "abcdef" and {token}.'), (2, None), (3, "password: abc"), (4, "an ordinary name: weather_and_the_sea_about_the_weather")]
    docs = spark.createDataFrame([*rows, *((i, "ordinary words about the weather and the sea " * 20) for i in range(5, 60))], "doc_id long, text string")
    model = secrets.train(secrets.labelled_samples(docs))
    found = {r.row.doc_id: [(secrets.KINDS[s.kind], s.value) for s in r.spans] for r in secrets.find_secrets(docs, model).collect()}
    assert found[1] == [("assign", "abcdef"), ("random", token)]
    assert not any(v for k, v in found.items() if k > 1)
    clean = {r.doc_id: r.text for r in secrets.redact(docs, model).collect()}
    assert clean[1] == 'say é [secret]" and [secret].' and clean[2] is None and clean[3] == rows[2][1]


def test_pattern_spans_equal_a_plain_search(spark):
    # Made-up fragments of credentials and prose for this test.
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", '"', "'", "AKIA", "ABCD1234" * 2, "0123456789abcdef" * 2, "é", " ", "\n", "abcdef", "G", "-"]
    rng = random.Random(4)
    texts = {i: "".join(rng.choices(parts, k=rng.randint(0, 60))) for i in range(300)}
    rules = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24),
    ]
    found = secrets.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), secrets.train(secrets.labelled_samples(spark.createDataFrame([], "doc_id long, text string"))))
    for r in found.select("row.doc_id", secrets.spans_text("base").alias("spans")).collect():
        want = [(m.start(), n, m.end(), k) for n, (k, p, g, least) in enumerate(rules) for m in re.finditer(p, texts[r.doc_id]) if len(m[g]) >= least]
        assert r.spans == ",".join(f"{k}:{start}:{end}" for start, _, end, k in sorted(want))


def test_random_strings_are_told_from_names_never_seen(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = secrets.train(secrets.labelled_samples(docs))
    names = ["getHttpServletRequestXmlConverterFactory", "maximum_number_of_open_connections", "AbstractSingletonProxyFactoryBean", "DEFAULT_REQUEST_TIMEOUT_SECONDS"]
    names += ["the-weather-report-of-last-summer", "InternalFrameInternalFrameTitlePaneMaximizeButton", "shuffle_partition_size_in_bytes", "createTemporaryTableFromQuery"]
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(rng.choices(letters, k=rng.randint(20, 60))) for _ in range(400)]
    found = secrets.find_secrets(spark.createDataFrame([(t, f"see {t} here") for t in names + tokens], "doc_id string, text string"), model)
    hit = {r.doc_id for r in found.where("size(spans) > 0").select("row.doc_id").collect()}
    assert not hit & set(names) and len(hit) >= 0.98 * len(tokens)


def test_mix_meets_its_targets_and_repeats(docs, texts):
    plan = mixing.plan_mix(docs).collect()
    again = mixing.plan_mix(docs.repartition(5)).collect()
    assert len(plan) == len(texts) and sorted(map(repr, plan)) == sorted(map(repr, again))
    by = collections.defaultdict(list)
    for r in plan:
        by[r.source].append(r)
    assert math.isclose(sum(rows[0].target for rows in by.values()), sum(r.size for r in plan))
    for rows in by.values():
        assert rows[0].target <= 3 * rows[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) <= max(r.size for r in rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_top_k_equals_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8], 0) for i in range(90)]
    rows += [(90, None, 0), (91, [1.0, None], 0), (92, [float("nan")], 0), (93, rows[0][1], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(vectors, F.col("vec_id") % 10 == 0, 7).collect()}
    whole = {i: np.floor(64 * np.array(v)) for i, v, _ in rows if i not in (90, 91, 92)}
    for q in range(0, 90, 10):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:7]
        assert [got[q, n] for n in range(1, 8)] == [(i, -s) for s, i in best]
    assert topk.top_k(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("kind", ["passages", "earlier"])
def test_repeats_are_cut_as_a_plain_search_cuts_them(docs, texts, kind):
    size = 12
    if kind == "passages":
        got = passages.remove_passages(docs, Units(size, 4, True)).collect()
        units, join = {i: [w.encode() for w in words(t)] for i, t in texts.items()}, b" "
    else:
        got = suffixes.remove_earlier(docs, Units(size, 4, False)).collect()
        units, join = {i: [bytes([b]) for b in (t or "").encode()] for i, t in texts.items()}, b""
    places = collections.defaultdict(list)
    for i, u in sorted(units.items()):
        for k in range(len(u) - size + 1):
            places[tuple(u[k : k + size])].append((i, k))
    cut = collections.defaultdict(set)
    for where in places.values():
        for i, k in where[1:] if kind == "earlier" else where if len(where) > 1 else []:
            cut[i].update(range(k, k + size))
    assert {r.doc_id: (r.n_units, r.n_removed, bytes(r.kept)) for r in got} == {
        i: (len(u), len(cut[i]), join.join(x for k, x in enumerate(u) if k not in cut[i])) for i, u in units.items()
    }


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, size=2).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = neardup.keep_one(docs, size=2)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_documents_without_an_id_are_treated_like_others(spark):
    rng = random.Random(8)
    one, two, three = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(3))
    near = two.rsplit(" ", 1)[0] + " end"
    rows = [(1, one), (None, two), (None, near), (None, three), (2, None), (None, one), (2**53 + 1, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = neardup.keep_one(docs, size=2).collect()
    assert len(kept) == 5 and {(1, one), (None, three), (2, None), (2**53 + 1, "short")} < set(map(tuple, kept))
    found = neardup.near_duplicates(docs, size=2).collect()
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(str(i) for i, _ in rows)
    left = [(r.doc_id, bytes(r.kept).decode()) for r in passages.remove_passages(docs, Units(12, 4, True)).collect()]
    want = [(1, ""), (None, ""), (None, two.split()[-1]), (None, "end"), (None, three), (2, ""), (2**53 + 1, "short")]
    assert sorted(left, key=str) == sorted(want, key=str)
    left = [(r.doc_id, bytes(r.kept).decode()) for r in suffixes.remove_earlier(docs, Units(30, 8, False)).collect()]
    assert {(1, one), (None, three), (None, ""), (2**53 + 1, "short")} <= set(left) and len(left) == len(rows)


def test_one_of_repeated_rows_stays(spark):
    text = "one row that was delivered twice under the same id by a loader that tried again"
    rows = [(1, text), (1, text), (2, text), (3, None), (3, None), (4, "another text altogether"), (5, None)]
    kept = neardup.keep_one(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect())) == [(1, text), (3, None), (4, rows[5][1]), (5, None)]


def test_language_scores_equal_a_plain_sum(docs, texts):
    all_words = {i: words(t) for i, t in texts.items()}
    one = collections.Counter(w for x in all_words.values() for w in x)
    two = collections.Counter(p for x in all_words.values() for p in zip(x, x[1:]))
    three = collections.Counter(p for x in all_words.values() for p in zip(x, x[1:], x[2:]))
    total = sum(one.values())
    for r in ngrams.score(docs).collect():
        w = all_words[r.doc_id]
        back = lambda a, b: 0.4 * one[b] / total if two[a, b] < 2 else two[a, b] / one[a]
        longer = lambda a, b, c: 0.4 * back(b, c) if three[a, b, c] < 2 else three[a, b, c] / two[a, b]
        want = sum(math.log(longer(*p)) for p in zip(w, w[1:], w[2:])) + sum(math.log(back(*p)) for p in zip(w[:2], w[1:2]))
        want += math.log(one[w[0]] / total) if w else 0
        assert math.isclose(r.log_score, want, abs_tol=1e-9) and (r.mean_score is None) == (not w)


def test_pieces_equal_the_tokenizer_with_any_chunk(docs, texts):
    from sentencepiece import SentencePieceProcessor

    model = read_model()
    want = {i: SentencePieceProcessor(model_proto=model).encode(t or "") for i, t in texts.items()}
    for chunk in (53, 10_000):
        encoded = pieces.encode(docs, model, chunk=chunk)
        assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.text for r in pieces.decode(encoded, model).collect()} == {i: t or "" for i, t in texts.items()}


def test_main_text_leaves_page_furniture_out():
    page = (
        "<head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav><div class='cookie-notice'>We use</div>"
        "<div id=content><h1>A  title &amp; more</h1><p>First <b>part</b><br>of the text, long enough to be the main text of a page.</p>"
        "<script>var a='<p>no</p>'</script><p>Second part.</p></div><div class=comments><p>Nice!</p></div><aside>Side</aside><footer>End</footer>"
    )
    want = "A title & more\n\nFirst part of the text, long enough to be the main text of a page.\n\nSecond part."
    assert html.main_text(page) == want
    assert html.main_text(None) == html.main_text("") == html.main_text("<nav>only</nav>") == ""


def test_article_elements_do_not_replace_a_longer_story():
    story = "A story that is long enough to be the main text of a page, told in one plain sentence."
    cards = "<article><h3>Another story</h3></article><article><h3>A third one</h3></article>"
    assert html.main_text(f"<body><div><h1>Title</h1><p>{story}</p><p>The end.</p></div>{cards}</body>") == f"Title\n\n{story}\n\nThe end."
    assert html.main_text(f"<body><p>Site</p><article><p>{story}</p></article><p>Imprint</p></body>") == story


@pytest.mark.parametrize("wrapper", [
    "div class='layout has-sidebar'", "div class='post tag-economy'", "div id='content' class='no-comments'", "div class='widget'", "form id=f",
])
def test_layout_with_a_furniture_name_keeps_its_text(wrapper):
    story = "A story that is long enough to be the main text of a page, told in one plain sentence."
    for tag in ("article", "p"):
        page = f"<body><{wrapper}><{tag}>{story}</{tag}><div class='comments'><p>Nice!</p></div></{wrapper.split()[0]}><p>Site</p></body>"
        assert html.main_text(page).startswith(story) and "Nice" not in html.main_text(page)


@pytest.mark.parametrize("element", [
    "div class=comments", "section id='disqus'", "div class='cookie-notice'", "div class='advert top'", "form action=x", "div class=newsletter",
])
def test_furniture_stays_out_whatever_its_length(element):
    name = element.split()[0]
    long = "<p>Made-up text of a reader, a notice or a form that goes on and on, longer than any story.</p>" * 30
    assert html.main_text(f"<body><{element}>{long}</{name}></body>") == ""
    story = "A story that is long enough to be the main text of a page, told in one plain sentence."
    assert html.main_text(f"<body><article><p>{story}</p><{element}>{long}</{name}></article></body>") == story
    assert html.main_text(f"<body><div><p>{story}</p></div><{element}>{long}</{name}></body>") == story


@pytest.mark.parametrize("part", ["<nav>", "<nav", "<div class=ad>", "<script>", "<form>", "<div class=widget>", "</div>", "<!--", "<a b='"])
def test_malformed_pages_take_time_in_line_with_their_length(part):
    began = time.process_time()
    html.main_text("<p>Text</p>" + part * 100_000)
    assert time.process_time() - began < 20


@pytest.mark.parametrize("run", [
    quality.quality_report, neardup.near_duplicates, passages.remove_passages, suffixes.remove_earlier, mixing.plan_mix, ngrams.score,
    lambda d: pieces.encode(d, read_model()), lambda d: secrets.find_secrets(d, secrets.train(secrets.labelled_samples(d))),
])
def test_empty_tables_give_empty_results(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_whole_set_sketches_never_differ_in_more_bits_than_the_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 400, n)).astype(np.uint64) for n in (1, 5, 90, 300, 300)]
    sketches = neardup.parities(np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])])
    for x, a in zip(sets, sketches):
        for y, b in zip(sets, sketches):
            assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(x, y))


def test_keep_one_shuffles_no_texts_when_few_go(spark):
    """The ids that stay are too many to send to every task here; those that go are few."""
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat_ws(' ', sha1(string(id div 2 * 2 + if(id < 20, 0, id % 2))), 'a', 'b') AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        kept = neardup.keep_one(docs)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().sparkPlan().toString()
        assert kept.count() == 4990
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
