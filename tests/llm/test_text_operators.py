"""Operators on documents and pages, against brute force on rows built here.

All texts are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from churnflow.llm import maxent_lm
from churnflow.llm.edited_tokens import TokenCounter, edit, edited_token_counts, plant
from churnflow.llm.graph import components
from churnflow.llm.languages import identify_languages, lowest_score, train_languages
from churnflow.llm.maxent_lm import language_model_scores
from churnflow.llm.near_copies import drop_near_copies, near_copy_groups
from churnflow.llm.page_text import extract_pages
from churnflow.llm.pieces import PieceCodec, decode_documents, encode_documents, token_digests
from churnflow.llm.source_mix import mix_report, mixed_documents, source_targets
from churnflow.llm.toxicity import drop_toxic, repeated, score_toxicity, train_toxicity

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, ids STRING"
ENGLISH = "the old house by the river was sold to a young couple who had been looking for something like this"
GERMAN = "das alte Haus am Fluss wurde an ein junges Paar verkauft, das schon lange nach so etwas gesucht hatte"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, langs=None, sources=None):
    rows = [
        (i, t, (langs or {}).get(i), (sources or {}).get(i, "a"), None, "clash") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, words: int, stock: str = ENGLISH) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(stock.split()) + pick.choice(["", "s", "ly"]) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    return [None, "", " \n\t ", "one", "two  words", "ünï 😀 \u0000 <s> ▁", "x" * 50_000, prose(1, 30_000), "A b C d E f", "a B c D e F"]


def test_near_copies_match_brute_force(spark, odd_texts):
    pick, texts = random.Random(5), list(odd_texts)
    for family in range(6):
        base = prose(100 + family, 150).split()
        for copy in range(12):
            words = list(base)
            for _ in range(copy // 2):
                words[pick.randrange(len(words))] = f"new{pick.random()}"
            texts.append(" ".join(words))
    docs = documents(spark, texts)
    found = near_copy_groups(docs).toPandas().set_index("doc_id")
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    assert found.component_id.sort_index().tolist() == group
    assert found.n_shingles.sort_index().tolist() == [len(s) for s in sets]
    assert (found.kept == (found.index == found.component_id)).all()
    repeated = docs.union(docs.where("doc_id = 20")).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    kept = drop_near_copies(repeated)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == len(set(group))
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 7), (9, 7)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {5: 5, 7: 5, 9: 5}


def test_pieces_equal_the_library(spark, odd_texts):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        codec = PieceCodec(file.read())
    pick = random.Random(2)
    parts = ["a", " ", "  ", "the", "▁", "\n", "é", "中", "😀", "in", "ing", "<0x0A>", "==", "\\", "er", "1"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(12)))
        ids = np.frombuffer(codec.encode(text), "<u4")
        assert ids.tolist() == library.encode(text)
        assert codec.decode(ids) == library.decode(ids.tolist())
    docs = documents(spark, odd_texts)
    for row in token_digests(docs, path).collect():
        ids = [1, *library.encode(odd_texts[row.doc_id] or ""), 2]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    encoded = encode_documents(docs, path)
    assert encoded.columns == docs.columns
    assert encoded.where("doc_id < 2").select("ids").distinct().first().ids == [1, 2]


def test_edits_keep_token_counts_exact(spark, odd_texts):
    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        counter = TokenCounter(file.read())
    pick = random.Random(3)
    parts = ["a", " ", "  ", "the", "'s", "'", "\n", "é", "1", "23", "!", "...", " x", "'ll"]

    def draw(most):
        return "".join(pick.choice(parts) for _ in range(pick.randrange(most + 1)))

    for _ in range(3000):
        text = draw(14)
        tree = plant(text, counter)
        for _ in range(3):
            start = pick.randint(0, len(text))
            text, _ = edit(text, tree, (start, pick.randint(start, min(len(text), start + 4)), draw(3)), counter)
            assert tree.total == len(counter.encoding.encode_ordinary(text))
    masked = "write to someone@example.com or 10.0.0.1 now"
    rows = edited_token_counts(documents(spark, [*odd_texts, masked]), path).orderBy("doc_id").collect()
    assert rows[0].n_tokens == 0 and rows[-1].n_edits == 2
    plain = "write to [email] or [address] now"
    assert rows[-1].n_tokens_edited == len(counter.encoding.encode_ordinary(plain))


def test_languages_of_held_out_texts(spark, odd_texts):
    texts = [prose(i, 40, ENGLISH if i % 2 else GERMAN) for i in range(120)]
    docs = documents(spark, texts, {i: "en" if i % 2 else "de" for i in range(120)})
    network = train_languages(docs.where("doc_id < 80"))
    found = identify_languages(docs.where("doc_id >= 80"), network).collect()
    assert sum(r.lang_pred == ("en" if r.doc_id % 2 else "de") for r in found) >= 38
    odd = identify_languages(documents(spark, [*odd_texts, "12 34 !"]), network).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True] * 3 + [False] * 7 + [True]
    assert all(0 <= r.score <= 1 for r in odd)
    assert train_languages(docs.limit(0)) is None
    assert identify_languages(docs.limit(1), None).first().lang_pred == "und"


def test_every_labelled_text_counts_for_the_lowest_score(spark):
    texts = [prose(i, 3 + i % 9, (ENGLISH, GERMAN)[i % 2]) + f" {i}" for i in range(6_000)]
    docs = documents(spark, texts, {i: ("en", "de")[i % 2] for i in range(6_000)})
    network = train_languages(docs.where("doc_id < 80"))
    scores = sorted(r.score for r in identify_languages(docs, network).collect())
    assert lowest_score(docs, network) == scores[5] / 2


def test_corpus_keeps_only_texts_in_a_known_language(spark):
    pick = random.Random(4)
    texts = [prose(i, 5 + i, (ENGLISH, GERMAN)[i % 2]) for i in range(200)]
    langs = {i: ("en", "de")[i % 2] for i in range(190)}
    # Made up for the test: encoded random bytes and random letters, no real keys.
    texts += [pick.randbytes(600).hex(), base64.b64encode(pick.randbytes(600)).decode()]
    texts += ["".join(pick.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(900)), "12 34", None]
    docs = documents(spark, texts, langs=langs).withColumn("score", F.lit("x")).withColumn("lang_pred", F.lit(1))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: ("en", "de")[i % 2] for i in range(200)}


def test_tokens_come_back_as_text(spark):
    texts = ["one two", "ünï 😀", "", None]
    rows = corpus_pipeline.tokenise(spark, documents(spark, texts), "").collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    model = tokenizer("piece_bpe_32k.model")
    again = decode_documents(encode_documents(documents(spark, texts), model), model).collect()
    assert {r.doc_id: (r.ids, r.decoded) for r in again} == {r.doc_id: (r.ids, r.decoded) for r in rows}


def test_toxicity_of_held_out_texts(spark, odd_texts):
    texts = [prose(i, 60) + (" you worthless idiot" if i % 4 == 0 else "") for i in range(200)]
    labels = [(i, int(i % 4 == 0)) for i in range(120)] + [(0, 0), (5, None), (None, 1), (10_000, 1)]
    labels = spark.createDataFrame(labels, "doc_id LONG, toxic INT")
    model = train_toxicity(documents(spark, texts), labels)
    found = score_toxicity(documents(spark, texts).where("doc_id >= 120"), model).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == 0 for r in score_toxicity(documents(spark, odd_texts), model).collect())
    kept = drop_toxic(documents(spark, texts), model)
    assert kept.columns == documents(spark, []).columns and {r.doc_id for r in kept.collect()} == {i for i in range(200) if i % 4}
    unlabelled = train_toxicity(documents(spark, texts), labels.limit(0))
    assert [r.predicted for r in score_toxicity(documents(spark, ["you idiot", "fine day"]), unlabelled).collect()] == [1, 0]


def test_a_passage_of_insults_counts_in_short_and_in_very_long_texts():
    insults, rest = [7] * 20, list(range(100, 30_000))

    def found(words):
        stems = np.array(words, np.uint64)
        return set(repeated(np.zeros(len(stems), np.int64), np.arange(len(stems)), stems, np.array([len(stems)]))[1].tolist())

    for length in (30, 999, 1000, 1001, 1499, 3000, 29_000):
        for start in (0, length // 3, length):
            assert found(rest[:start] + insults + rest[start:length]) == {7}
    assert found([7, *rest[:4000], 7]) == found([7]) == found([0, 0, 0]) == set()


def test_language_model_against_counted_words(spark, odd_texts):
    texts = odd_texts + [prose(i, 200) for i in range(30)]
    held = F.col("doc_id") % 5 == 0
    rows = language_model_scores(documents(spark, texts), held).collect()
    words = [[*(t or "").encode().lower().split(), "end"] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        known = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in known)
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(known), sum(counts[w] > 0 for w in known), total)
        assert r.score < 1e-6


def test_language_model_score_is_the_sum_over_words():
    """Random weights, and one softmax at a time for comparison."""
    rng = np.random.default_rng(5)
    texts = pa.array(["One two  three two one", None, "", "zwei \u00fcber drei " * 40])
    rows = maxent_lm._table_rows(3_000_000)
    assert rows > 1 << 16
    weights = rng.normal(size=(rows, maxent_lm.CLASSES)).astype(np.float32)
    classes = rng.integers(0, maxent_lm.CLASSES, 1 << 16)
    mass = rng.random(maxent_lm.CLASSES)
    tokens = [run for _, _, run in maxent_lm.read_tokens(texts)]
    words = np.unique(np.concatenate([run.hashes for run in tokens]))
    model = maxent_lm.Model(classes, weights, words, rng.random(len(words)), mass)
    batch = pa.RecordBatch.from_arrays([texts, pa.array(range(4)), pa.array([False] * 4)], ["text", "doc_id", "held_out"])
    got = [x for out in maxent_lm._scored(SimpleNamespace(value=model))(iter([batch])) for x in out.to_pylist()]
    expected = [0.0] * 4
    for (first, _, run) in maxent_lm.read_tokens(texts):
        places = maxent_lm.features(run, classes, rows)
        for at, word in enumerate(run.hashes):
            logits = [sum(float(weights[place, k]) for place in places[at]) for k in range(maxent_lm.CLASSES)]
            kind = classes[run.endings[at]]
            chance = math.exp(logits[kind]) / sum(map(math.exp, logits))
            within = model.log_counts[np.searchsorted(words, word)] - mass[kind]
            expected[first + run.row[at]] += math.log10(chance) + within
    assert [x["log_counts"] + x["gain"] for x in got] == pytest.approx(expected, rel=1e-4)
    assert [x["n_tokens"] for x in got] == [6, 1, 1, 121]


def test_weights_are_averaged_by_their_updates():
    rows = np.array([3, 700, 3])
    change = np.repeat([[1.0], [2.0], [4.0]], maxent_lm.CLASSES, axis=1)
    found = maxent_lm._averaged(pa.Table.from_batches([maxent_lm._changes(rows, np.array([1, 5, 2]), change)]))
    assert found.column("row").to_pylist() == [3, 700] and found.column("times").to_pylist() == [3, 5]
    assert maxent_lm._unpacked(found)[:, 0] == pytest.approx([3.0, 2.0])


def test_language_model_learns_from_every_word():
    classes, none = np.ones(1 << 16, np.int64), np.zeros(0)
    start = np.zeros((maxent_lm.LEAST_ROWS, maxent_lm.CLASSES), np.float32)
    model = SimpleNamespace(value=maxent_lm.Model(classes, start, none, none, none))
    texts = pa.RecordBatch.from_pydict({"text": [prose(1, 500), "", "one two"]})
    learned = list(maxent_lm._trained(model)(iter([texts])))
    tokens = 500 + 2 + 3
    assert sum(sum(batch.column("times").to_pylist()) for batch in learned) == tokens * maxent_lm.FEATURES


def test_mix_meets_its_targets(spark, odd_texts):
    texts = odd_texts + [prose(i, 20 + i % 90) for i in range(600)]
    sources = {i: [None, "a", "b", "c"][i % 4] for i in range(len(texts))}
    docs = documents(spark, texts, sources=sources)
    report = mix_report(docs)
    rows = report.collect()
    assert sorted(rows) == sorted(mix_report(docs.repartition(5)).collect())
    assert all(r["size"] == len((texts[r.doc_id] or "").encode().split()) and r.taken <= 2 * r["size"] for r in rows)
    for name in (None, "a", "b", "c"):
        own = [r for r in rows if sources[r.doc_id] == name]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    taken = report.where("size > 0").select(F.sum(F.col("taken") / F.col("size"))).first()[0]
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("text rlike '[^ \\n\\t]'").count() == round(taken)
    assert source_targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 200, "b": 500 / 3, None: 250 / 3})


def test_pages_lose_all_but_the_article(spark):
    page = (
        '<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><header>Site</header>'
        '<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>'
        '<div class="content post-{n}"><h1>Title &amp; more</h1><p>First  line<br>goes\non &lt;here&gt;.<p>Second <b>bold</b> one.'
        '<div class="comments"><p>Reader says a lot of things, more than the article itself does, again and again</p></div></div>'
        '<aside>Other stories</aside><form><p>Search</p></form><footer>&copy; us</footer></body></html>'
    )
    rows = [(i, "https://a.example/x", page.replace("{n}", str(i)), "clash") for i in range(6)]
    rows += [(6, None, None, ""), (7, "not a url", "", ""), (8, "https://b.example", "just text < 5", ""), (9, "https://a.example/y", "<p>Short &eacute;</p>", "")]
    found = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, text STRING")).collect()}
    article = "Title & more\nFirst line goes on <here>.\nSecond bold one."
    assert [found[i].text for i in range(10)] == [article] * 6 + ["", "", "just text < 5", "Short é"]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_wrappers_named_after_page_parts_keep_their_article(spark):
    text = "<h1>Title</h1><p>" + prose(1, 60) + "</p>"
    around = '<div class="sidebar">Older stories</div><div id="comments"><article class="comment-body">' + prose(2, 300) + "</article></div>"
    pages = [
        f'<body><div class="page has-sidebar"><div class="post">{text}</div>{around}</div></body>',
        f'<body><div id="header-fixed-layout"><div class="post">{text}</div></div><div class="footer">us</div></body>',
        f'<body><div class="promo-grid"><article>{text}</article>{around}</div></body>',
        f'<body><svg viewBox="0 0 1 1"/><div class="post">{text}</div><svg><text>icon</text></svg></body>',
        f'<body><div class="post">{text}</div>{around}</body>',
    ]
    rows = [(i, f"https://{i}.example/", page) for i, page in enumerate(pages)]
    found = extract_pages(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(len(pages)), "Title\n" + prose(1, 60))


def test_pages_keep_the_whole_article_of_each_template(spark):
    intro, body = prose(3, 20), prose(4, 200)
    whole = f"Title\n{intro}\n{body}"
    parts = f'<h1>Title</h1><p>{intro}</p><div class="body"><p>{body}</p></div>'
    teaser = f'<div class="story"><p>{prose(5, 12)}</p></div>'
    nested = f"<body><article>{parts}</article></body>"
    plain = f'<body><div class="entry">{parts}</div><div class="more"><a href="/">{prose(6, 30)}</a></div></body>'
    story = f'<body><div class="story"><p>{body}</p></div></body>'
    other = f'<body>{teaser}<div class="report"><p>{body}</p></div></body>'
    pages = [("https://a.example/", nested, whole), ("https://b.example/", plain, whole)]
    pages += [("https://c.example/", story, body)] * 5 + [("https://c.example/", other, body)]
    pages += [(None, story, body)] * 5 + [(None, other, body)]
    rows = [(i, url, page) for i, (url, page, _) in enumerate(pages)]
    found = extract_pages(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()
    assert {r.page_id: r.text for r in found} == {i: text for i, (_, _, text) in enumerate(pages)}


def test_pages_keep_short_passages_topics_and_their_own_article(spark):
    body, end = prose(7, 110), "A short last word."
    beside = f'<body><nav><a href="/">Home</a></nav><div class="wide"><div class="part"><p>{body}</p></div><div class="rest"><p>{end}</p></div></div></body>'
    share = f'<body><div class="story"><p>{body}</p><div class="market-share"><p>{end}</p></div><p>At <span class="share-price">12 euros</span> each.</p><div class="share-buttons">Send it</div></div></body>'
    usual = f'<body><div class="story"><p>{body}</p></div></body>'
    teaser = f'<body><div class="story"><p>{prose(8, 60)}</p></div><div class="links"><a href="/">{prose(9, 40)}</a></div><div class="report"><p>{body}</p></div></body>'
    pages = [("https://a.example/", beside, f"{body}\n{end}"), ("https://b.example/", share, f"{body}\n{end}\nAt 12 euros each.")]
    pages += [("https://c.example/", usual, body)] * 9
    rows = [(i, url, page) for i, (url, page, _) in enumerate(pages)] + [(99, "https://c.example/", teaser)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")).collect()}
    assert body in found.pop(99)
    assert found == {i: text for i, (_, _, text) in enumerate(pages)}
