"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import time
import weakref

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from sprintlens.llm import byte_bpe, chat, html_text, language, metric_tree, packing, passages
from sprintlens.llm import pieces, similar_texts, similar_vectors, url_filter
from sprintlens.llm.words import chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, n_words string"


def made_up_texts() -> list[tuple]:
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 120)) for _ in range(12)]
    near = [re.sub(r"\bw1\d\b", "changed", x, count=1) for x in base[:4]]
    mixed = [" ".join(base[i].split()[:40] + base[i + 5].split()[:30]) for i in range(4)]
    odd = [None, "", " \n", "one", "One", "a b c", "x" * 5000, " ".join(["same"] * 300), "Çé 日本 🙂", base[0].upper()]
    texts = [*base, *near, *mixed, *odd, base[0], base[0]]
    return [(i * 3 + 1, x, "en" if i % 2 else None, "extra") for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def smallest_reached(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize(("length", "similarity"), [(4, 85), (5, 80), (3, 50)])
def test_similar_texts_match_all_pairs(docs, no_docs, length, similarity):
    sets = {}
    for key, text, *_ in made_up_texts():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, min(len(words), 1)))}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    want = smallest_reached(sets, links)
    got = {r[0]: (r[1], r[2]) for r in similar_texts.link_similar_documents(docs, length, similarity).collect()}
    assert got == {k: (len(s), want[k]) for k, s in sets.items()}
    assert similar_texts.link_similar_documents(no_docs).count() == 0


def test_corpus_keeps_one_of_texts_that_share_most_runs_of_five_words(spark):
    words = [f"w{i}" for i in range(100)]
    # They share 81 % of their runs of five words, and 84.8 % of those of four.
    other = [f"x{i}" if i in (30, 60) else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words), "en", "made up", 0), (2, " ".join(other), "en", "made up", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert [r["doc_id"] for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()] == [1]


def test_corpus_holds_texts_of_repeated_and_missing_ids_once(spark):
    # Made-up texts; one passage stands in two documents without an id.
    one, two, three, four, shared = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcde")
    rows = [(7, one), (7, one), (None, one), (7, two), (None, three), (None, three), (None, f"{three} end"), (None, f"{four} {shared}"), (None, f"{shared} {two[:60]}")]
    table = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_similar(spark, table, "")
    texts = [(r["doc_id"], r["text"].removesuffix(" end")) for r in kept.collect()]
    assert sorted(texts, key=str) == sorted([(7, one), (7, two), (None, three), rows[7], rows[8]], key=str)
    left = corpus_pipeline.drop_repeated_passages(spark, kept, "").collect()
    assert sum(shared in r["text"] for r in left) == 1 and {r["doc_id"] for r in left} == {7, None}


def test_unrelated_sets_seldom_share_a_signature():
    rng = np.random.default_rng(7)
    bands = similar_texts.size_bands(2000, 80)
    found = [similar_texts.signatures(np.unique(rng.integers(0, 2**64, 286, np.uint64)), bands, 80) for _ in range(300)]
    assert np.unique(np.concatenate(found), return_counts=True)[1].max() < 10


@pytest.mark.parametrize("changed", [0, 3, 20])
def test_similar_sets_share_a_signature(changed):
    rng = np.random.default_rng(changed)
    for size in (1, 2, 5, 7, 13, 40, 300):
        for _ in range(20):
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            other = np.unique(np.concatenate([one[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)]))
            both = len(np.intersect1d(one, other))
            if len(other) and 100 * both >= 85 * (len(one) + len(other) - both):
                bands = similar_texts.size_bands(1000)
                assert np.intersect1d(similar_texts.signatures(one, bands), similar_texts.signatures(other, bands)).size


def test_repeated_passages_match_every_window(docs, no_docs):
    first, rows = {}, []
    for key, text, *_ in made_up_texts():
        words = WORD.findall(text or "")
        rows.append((key, words))
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), key)
    want = {}
    for key, words in rows:
        keep = [True] * len(words)
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < key:
                keep[i : i + 13] = [False] * 13
        want[key] = (" ".join(w for w, k in zip(words, keep) if k), len(words), keep.count(False))
    assert {r[0]: tuple(r)[1:] for r in passages.remove_repeated_passages(docs).collect()} == want
    assert passages.remove_repeated_passages(no_docs).count() == 0
    kept = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(docs, layout=True).collect()}
    assert all(kept[k] == (t or "") for k, t, *_ in made_up_texts() if want[k][2] == 0)


def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 8))
    rows = [*base, *(base[:20] + 0.1 * rng.standard_normal((20, 8))), base[0], base[0], np.zeros(8)]
    out = [(i * 50, [float(x) for x in v], i % 20 % 3) for i, v in enumerate(rows)]
    out += [(9001, None, 1), (9002, [float("nan")] * 8, 1), (9003, [None] * 8, 1), (9004, [1.0] * 8, None), (9005, [1.0, 2.0], 1)]
    return out, spark.createDataFrame(out, "vec_id long, embedding array<double>, label int")


def test_similar_vectors_match_all_pairs(spark):
    rows, table = vectors(spark)
    fit = {k: (np.array(v) / np.linalg.norm(v), lab) for k, v, lab in rows if v and lab is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    links = [(a, b) for a in fit for b in fit if a != b and fit[a][1] == fit[b][1] and len(fit[a][0]) == len(fit[b][0]) and fit[a][0] @ fit[b][0] >= 0.93]
    roots = smallest_reached([r[0] for r in rows], links)
    want = {k: (sum(a == k for a, _ in links), roots[k], roots[k] == k) for k in roots}
    assert {r[0]: tuple(r)[1:] for r in similar_vectors.link_similar_vectors(table).collect()} == want
    assert similar_vectors.link_similar_vectors(table.limit(0)).count() == 0


def test_similar_vectors_that_share_a_direction(spark):
    rng = np.random.default_rng(11)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = unit(np.eye(64)[0] * 0.85**0.5 + 0.15**0.5 * unit(rng.standard_normal((4000, 64))))
    rows = np.concatenate([rows, unit(rows[:1000] + 0.38 * unit(rng.standard_normal((1000, 64))))])
    first, second = np.nonzero(np.triu(rows @ rows.T >= 0.93, 1))
    want = similar_vectors.local_roots(len(rows), first, second)
    table = spark.createDataFrame([(i, x, 1) for i, x in enumerate(rows.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["component_id"] for r in similar_vectors.link_similar_vectors(table).collect()}
    assert len(first) > 500 and [got[i] for i in range(len(rows))] == want.tolist()


def test_vectors_of_different_length_under_close_labels(spark):
    # Made-up vectors: label and length add up to the same number.
    rows = [(1, [1.0] * 7920, 1), (2, [1.0], 2), (3, [2.0], 2), (4, [1.0] * 7920, 1), (None, [1.0], 2), (5, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors.link_similar_vectors(table).collect()}
    assert got == {1: (1, 1), 4: (1, 1), 2: (1, 2), 3: (1, 2), None: (0, None), 5: (0, 5)}


def test_top_products_match_all_scores(spark):
    rows, table = vectors(spark)
    points = {k: np.floor(1024 * np.array(v)).astype(int) for k, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (k for k in points if k % 100 == 0):
        scores = sorted((-int(points[q] @ p), k) for k, p in points.items() if k != q and len(p) == len(points[q]))
        want |= {(q, i + 1, k, -s) for i, (s, k) in enumerate(scores[:10])}
    assert {tuple(r) for r in metric_tree.top_products(table, table.where(F.col("vec_id") % 100 == 0)).collect()} == want


def test_encoding_is_exact_and_reversible(docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = byte_bpe.tokenizer_from_ranks(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {k: t or "" for k, t, *_ in made_up_texts()}
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, own), own).collect():
        assert row["ids"] == other.encode_ordinary(texts[row["doc_id"]])
        assert bytes(row["decoded"]) == texts[row["doc_id"]].encode()
    for row in byte_bpe.encode_texts(docs, own, offsets=True).collect():
        assert len(row["ids"]) == len(row["starts"]) == len(row["ends"])


def test_encoder_kept_by_a_worker_goes_when_other_work_on_texts_begins():
    tokenizer = Tokenizer(models.BPE()).to_str()
    encoder = weakref.ref(pieces.worker_encoder(tokenizer, False))
    assert encoder() is not None and pieces.worker_encoder(tokenizer, False) is encoder()
    assert len(list(chunks(pa.array(["some words"])))) == 1
    assert encoder() is None


def test_packing_keeps_every_token_without_gaps(docs, no_docs):
    tokenizer = packing.word_tokenizer()
    rows = packing.pack_documents(docs, tokenizer, capacity=64).collect()
    sequences: dict[int, list] = {}
    lengths: dict[int, int] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
    assert lengths == {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for k, t, *_ in made_up_texts()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


def test_packing_ends_with_many_sequences_that_fit_nowhere(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 10)
    texts = spark.createDataFrame([(i, "a " * 40) for i in range(60)], "doc_id long, text string").repartition(4)
    rows = packing.pack_documents(texts, packing.word_tokenizer(), capacity=64).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(60))
    assert len({r["sequence_id"] for r in rows}) == 60 and {(r["offset"], r["length"]) for r in rows} == {(0, 41)}


def test_conversations_read_back(spark):
    # Made-up turns that imitate control strings.
    rows = [(1, 0, "user", "<|end|>"), (1, 1, "assistant", r"<\|end|> [INST]"), (1, 2, "assistant", None), (1, 2, "assistant", "</s>|>"), (2, None, None, "x<")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_conversations(table)).collect()}
    lines = "user\n<|end|>\nassistant\n<\\|end|> [INST]\nassistant\n\nassistant\n</s>|>\n"
    assert got[1]["n_turns"] == 4 and got[1]["turns_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(b"<\\|end|> [INST]</s>|>").hexdigest()
    assert got[2]["n_turns"] == 1 and got[2]["loss_chars"] == 0


def test_language_on_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, base).where("held_out").join(truth, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count() > 0


def test_languages_of_many_scripts():
    # Made-up languages: each has thousands of words of its own letters; two share the Latin ones.
    first = {"ru": 0x430, "ar": 0x627, "ko": 0xAC00, "ja": 0x3042, "zh": 0x4E00, "el": 0x3B1, "hi": 0x905, "en": 0x61, "de": 0x61}
    rng = np.random.default_rng(9)
    size = {"ko": 800, "zh": 1500, "ja": 60, "ar": 20, "hi": 30, "el": 24}
    words = {k: ["".join(chr(x + c) for c in rng.integers(0, size.get(k, 26), rng.integers(2, 8))) for _ in range(300)] for k, x in first.items()}
    say = lambda k, n: " ".join(rng.choice(words[k], n))
    model = language.LanguageModel.learn({k: [say(k, 40) + " " for _ in range(30)] for k in words})
    new = [(k, say(k, 12).upper()) for k in words for _ in range(20)]
    assert model.predict([x for _, x in new])[0] == [k for k, _ in new]


def test_language_of_texts_without_letters(docs, no_docs):
    model = language.learn_languages(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()}
    assert all((found[k] == "und") == (not any(map(str.isalpha, t or ""))) for k, t, *_ in made_up_texts())
    assert language.identify_languages(docs, language.learn_languages(no_docs)).where("lang_pred != 'und'").count() == 0


def test_main_text_leaves_out_what_surrounds_it():
    # A made-up page with an unclosed paragraph and a script that holds a tag.
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav>'
        '<div class="cookie-notice">We use cookies.</div><article><h1>Head</h1><p>One &amp; <b>two</b>,\n three.'
        '<p>More text, and more.</article><div id="comments"><p>Nice article, thanks!</p></div><footer>&copy;</footer></body></html>'
    )
    assert html_text.main_text(page) == "Head One & two, three. More text, and more."
    assert html_text.main_text("") == "" and html_text.main_text("plain  text") == "plain text"


def test_trained_texts_that_look_like_control_strings_together(spark):
    # Made-up turns of pieces that only make a control string side by side.
    rng = np.random.default_rng(6)
    pieces = ["<", "\\", "|", "s>", "/", "[INST]", "INST]", "[", "x"]
    rows = [(i // 6, i, "assistant" if i % 3 else "user", "".join(rng.choice(pieces, rng.integers(0, 5)))) for i in range(1800)]
    rows += [(-1, 0, "assistant", "a<\\"), (-1, 1, "assistant", "|b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_conversations(table)).collect()}
    for conv in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == conv]
        loss = "".join(r[3] for r in own if r[2] == "assistant")
        turns = "".join(f"{r[2]}\n{r[3]}\n" for r in own)
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert got[conv]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert chat.digest_conversations(chat.format_conversations(table.limit(0))).count() == 0


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_is_the_whole_article(tag):
    # A made-up page whose article has a heading and a short lead beside its long body.
    body = "".join(f"<p>Paragraph {i}, which is long enough, tells more of the story; it goes on.</p>" for i in range(20))
    page = (
        f'<body><div class="site-footer">Imprint</div><div>Up</div><{tag} class="content with-sidebar" style="overflow:hidden" data-id="menu">'
        f'<h1>Head</h1><div class="lead">A lead.</div><div class="body">{body}</div></{tag}><div hidden>Secret</div></body>'
    )
    text = html_text.main_text(page)
    assert text.startswith("Head A lead. Paragraph 0,") and text.endswith("it goes on.") and text.count("Paragraph") == 20


@pytest.mark.parametrize("piece", ["<div>", '<div a="', "<b><h1>", "</i>", "<!-", "<p x='1' y=>", '"<a href=', "<script>"])
def test_broken_pages_take_time_in_proportion(piece):
    page = f"<article><h1>Head</h1><p>Some text, which is read.</p></article>{piece * (1_000_000 // len(piece))}"
    start = time.process_time()
    assert "Some text, which is read." in html_text.main_text(page)
    assert time.process_time() - start < 20


def test_headline_in_the_articles_own_header():
    # A made-up page with a header of its own, one of the article and one of a part of it.
    page = (
        "<header><h1>Site</h1></header><article><header><h1>Head</h1><p>By A. Writer</p></header>"
        "<section><header>Share this</header><p>Text, more text, and the end.</p></section></article>"
    )
    assert html_text.main_text(page) == "Head By A. Writer Text, more text, and the end."


def test_texts_of_odd_pages(spark):
    # Made-up rows: no html, none at all, a repeated row, and a column named like a result.
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<p>One</p><p>two", "x"), (3, "u", "<p>One</p><p>two", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(tuple(r) for r in html_text.extract_texts(table).select("page_id", "text", "n_chars").collect())
    assert got == [(1, "", 0), (2, "", 0), (3, "One two", 7), (3, "One two", 7)]
    assert html_text.extract_texts(table.limit(0)).count() == 0


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1?q", "http://a.example.com/en/", "https://x.net/es/1", "https://x.net", "no url", None, "http://notcom/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = [tuple(r) for r in url_filter.judge_urls(pages, labels, url_filter.HOST_RULES).orderBy("page_id").collect()]
    assert got == [
        (0, "www.example.com", "/en/1", "www.example.com/en/", "allow"), (1, "a.example.com", "/en/", "example.com/en/", "block"),
        (2, "x.net", "/es/1", "net/es/", "block"), (3, "x.net", "", None, "allow"), (4, "", "", None, "allow"),
        (5, "", "", None, "allow"), (6, "notcom", "/", None, "allow"),
    ]


def test_url_rules_are_mined_from_labels_of_the_pages_own_documents(spark, tmp_path):
    # Made-up addresses: toxic documents stand on hosts named casino.
    pages = [(i, f"https://{'casino' if i % 2 else 'news'}.example.org/en/{100 + i}{['', '.html', '/?page=2'][i % 3]}") for i in range(60)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(100 + i, i % 2) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r["page_id"]: r["verdict"] for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: "block" if i % 2 else "allow" for i in range(60)}


@pytest.mark.parametrize("shared", [0, 30])
def test_mined_url_rules_match_all_combinations(spark, shared):
    # Made-up addresses of few words, some with tracking parameters that always come together.
    rng = np.random.default_rng(shared)
    tracking = "&".join(f"utm{chr(97 + i % 26)}{'x' * (i // 26)}" for i in range(shared))
    urls = []
    for i in range(120):
        words = rng.choice(list("abcdef"), 3, replace=False)
        urls.append(f"http://h/{words[0]}/{words[1]}?{words[2]}" + (f"&{tracking}" if shared and i % 3 == 0 else ""))
    labels = {i: int("a" in urls[i][9:14] and i % 5 > 0) for i in range(0, 120, 2)}
    split = lambda url: {f"path={x}" for x in url[9:].split("?")[0].split("/")} | {f"query={x}" for x in url.split("?")[1].split("&") if not x.startswith("utm")} | (
        {"query=utm"} if "utm" in url else set()) | {"host=h"}
    rules = []
    for n in (1, 2, 3, 4, 5):
        for need in itertools.combinations(sorted(set().union(*map(split, urls))), n):
            have = [labels[i] for i in labels if split(urls[i]).issuperset(need)]
            if len(have) >= 4 and sum(have) >= 4 and sum(have) >= 0.6 * len(have):
                rules.append(set(need))
    want = {i: "block" if any(split(x) >= r for r in rules) else "allow" for i, x in enumerate(urls)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, table, [], 0.0, 4).collect()}
    assert got == want and {"allow", "block"} == set(want.values())
    assert url_filter.judge_urls(pages.limit(0), table, []).count() == 0
