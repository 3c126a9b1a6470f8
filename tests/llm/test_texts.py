"""Languages, likelihood, personal data, secrets, source mix and main text."""

import math
import random
import re
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm import lattice as L
from churnlab.llm.language import _words, predict_language, train_languages
from churnlab.llm.likelihood import text_likelihood
from churnlab.llm.mixing import mix_sources
from churnlab.llm.pages import extract_main_text, main_text, train_extractor
from churnlab.llm.personal import find_personal_data
from churnlab.llm.secrets import (AFTER, BEFORE, FROM, _candidates, _each, find_secrets, fit_network, labelled_blocks,
                                  train_network)

TEXTS = {"en": "the weather is lovely and we would like to walk along the river this morning with friends",
         "de": "das Wetter ist schön und wir möchten heute morgen mit Freunden am Fluss entlang gehen",
         "fr": "le temps est beau et nous voudrions marcher ce matin avec des amis le long de la rivière"}


def sentences(lang, seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(TEXTS[lang].split()) for _ in range(12))


def test_word_scores_sum_over_all_segmentations(vocabulary):
    pieces = {vocabulary_piece: i for i, vocabulary_piece in enumerate(["▁a", "a", "b", "ab", "▁ab", "▁", "ba"])}
    small = L.Vocabulary(list(pieces))

    def total(word):
        @lru_cache
        def rest(at):
            if at == len(word):
                return 1.0
            ways = [(at + 1, small.unknown)] if word[at] not in pieces else []
            ways += [(end, pieces[word[at:end]]) for end in range(at + 1, len(word) + 1) if word[at:end] in pieces]
            return sum(math.exp(small.start[p]) * rest(end) for end, p in ways)
        return rest(0)

    words = ["ab", "abba", "c", "", "abcab" * 4, "a" * 90, "abcab" * 25, "ba" * 120]
    got = L.word_scores(small, small.start[:, None], words)[:, 0]
    assert np.allclose(got, [math.log(total(L.MARK + w)) for w in words])
    counts = np.array([[2.0], [1.0], [1.0], [1.0]])
    expected = L.expected_pieces(small, small.start, ["ab", "abba", "c", "ab" * 200], counts)[:, 0]
    assert expected[pieces["▁a"]] + expected[pieces["▁ab"]] + expected[pieces["▁"]] == pytest.approx(5)
    sizes = np.array([len(piece) for piece in pieces] + [1])
    assert expected @ sizes == pytest.approx(2 * 3 + 5 + 2 + 401)


def test_languages(make_docs, vocabulary):
    learn = make_docs([(i, sentences(lang, i), lang, "a") for i, lang in enumerate(["en", "de", "fr"] * 20)])
    model = train_languages(learn, vocabulary)
    new = make_docs([(i, sentences(lang, 100 + i), lang, "a") for i, lang in enumerate(["en", "de", "fr"] * 5)]
                    + [(50, "123 -- !", "en", "a")])
    got = predict_language(new, model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got if r.doc_id < 50)
    assert {r.lang_pred for r in got if r.doc_id in (50, 900, 901, 902)} == {"und"}
    empty = train_languages(make_docs([], odd=False), vocabulary)
    assert {r.lang_pred for r in predict_language(new, empty).collect()} == {"und"}


def test_rare_languages_are_learned(make_docs, vocabulary):
    rows = [(i, sentences("de" if i % 300 == 7 else "en", i), "de" if i % 300 == 7 else "en", "a")
            for i in range(3000)]
    model = train_languages(make_docs(rows, odd=False), vocabulary, sample=20)
    assert model.languages == ["de", "en"]
    new = make_docs([(i, sentences("de", 5000 + i)) for i in range(10)], odd=False)
    assert {r.lang_pred for r in predict_language(new, model).collect()} == {"de"}


def test_text_likelihood(make_docs, vocabulary):
    rows = [(i, sentences("en", i)) for i in range(30)] + [(40, "The river"), (41, "qzx jvk"), (42, "the  RIVER")]
    held_out = F.col("doc_id") >= 40
    got = {r.doc_id: r for r in text_likelihood(make_docs(rows), held_out, vocabulary, block_bytes=500).collect()}
    words = [w for i, t in rows if i < 40 for w in t.lower().split()]
    total, distinct = len(words) + 30, len(set(words)) + 1
    assert got[40].n_tokens == 3 and got[40].n_known == 3 and got[40].train_tokens == total
    counts = [words.count("the"), words.count("river"), 30]
    want = sum(math.log10((c + 1) / (total + distinct + 1)) for c in counts)
    assert got[40].base_score == pytest.approx(want) and got[41].n_known == 1
    assert got[40].score == pytest.approx(got[42].score) and got[40].score > got[41].score
    assert got[900].n_tokens == 1 and got[900].score == got[902].score < 0


def test_personal_data(make_docs):
    # Made-up addresses and numbers, valid and not.
    texts = ["mail x@y.z@w.v or a.b+c@mail.example.com, 10.0.0.255 10.0.0.256", "card 4111 1111 1111 1111 and 4111111111111112",
             "+1 (222) 555-0101 +12 é 1.2.3.4.5.6.7.8", "1" * 5000 + "@" + "a" * 5000]
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans if s.kind != "identifier"]
           for r in find_personal_data(make_docs(list(enumerate(texts)))).collect()}
    assert got[0] == [("email", "x@y.z"), ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255")]
    assert got[1] == [("card", "4111 1111 1111 1111")] and got[3] == [] and got[900] == []
    assert got[2] == [("phone", "+1 (222) 555-0101"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    spans = find_personal_data(make_docs([(1, "é " + texts[2])])).where("doc_id = 1").first().spans
    assert all(("é " + texts[2])[s.start:s.end] == s.value for s in spans)


def test_secrets(make_docs):
    # Made-up credentials.
    texts = ['API_key: "abc123xyz"', "token=secret password: abc", "AKIA" + "A1" * 8 + " AKIA123", "f" * 24 + "g" + "0" * 23]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(make_docs(list(enumerate(texts)))).collect()}
    assert got[0] == [("assign", 0, 19)] and got[1] == [("assign", 0, 12)]
    assert got[2] == [("access", 0, 20)] and got[3] == [("hex", 0, 24)] and got[900] == []


@pytest.mark.parametrize(("text", "tokens"), [
    ("the key is qwertyuiopasdfghjkl", ["qwertyuiopasdfghjkl"]), ("pw: hunter2, pw: hunterx", ["hunter2", "hunterx"]),
    ("keyboards and keys", []), ("token abcdef9 " + "x" * 90 + "7", ["abcdef9", "x" * 90 + "7"])])
def test_candidates_for_secrets(text, tokens):
    # Made-up passwords.
    found = _candidates(text, [])
    assert [text[start:end] for start, end, _, _ in found] == tokens
    assert {len(window) for *_, window in found} <= {BEFORE + FROM + AFTER}


def test_secret_network_tells_keys_from_numbers():
    draw = random.Random(1)
    make = [lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32)),
            lambda: f"{draw.randrange(10**4)}-{draw.randrange(10**4)}"]
    labels = np.array([i % 2 == 0 for i in range(400)])
    windows = [("see the text ..." + make[0 if found else 1]()).ljust(64, "\0") for found in labels]
    network = train_network(windows[:300], labels[:300])
    found = network.probability(windows[300:]) >= network.threshold
    assert (found == labels[300:]).mean() > 0.95
    assert train_network(windows[:3], labels[:3]) is None


def test_secret_network_learns_from_all_candidates(spark):
    # Made-up keys and numbers.
    rows = spark.range(20_000).selectExpr(
        "id % 10 = 0 as found",
        "rpad(concat('see the text ...', if(id % 10 = 0, md5(string(id)), concat(id, '-', id * 7))), 80, ' ') as window")
    blocks = labelled_blocks(rows.unionAll(rows)).cache()
    assert blocks.count() == 2
    assert blocks.selectExpr("sum(size(windows))", "sum(size(filter(labels, x -> x)))").first() == (20_000, 2_000)
    network = fit_network(_each(blocks), epochs=2)
    new = ["see the text ..." + text.ljust(64) for text in ("0a1b2c3d4e5f60718293a4b5c6d7e8f9", "31337-219359")]
    assert (network.probability(new) >= network.threshold).tolist() == [True, False]


def test_source_mix(make_docs):
    rows = [(i, "w " * (5 + i % 9), None, "abc"[i % 7 % 3] if i % 11 else None) for i in range(600)]
    got = mix_sources(make_docs(rows)).collect()
    assert len(got) == 604 and got[0].size is not None
    sizes = {r.source: r.source_size for r in got}
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    for source, target in targets.items():
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 30
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(make_docs(rows)).collect()), key=str)
    assert mix_sources(make_docs([], odd=False)).count() == 0


def test_main_text(spark):
    # Made-up pages; every second one marks its article only by layout.
    def page(i, marked):
        words = [" ".join(sentences("en", 10 * i + j).split()) for j in range(4)]
        box = ("<article>", "</article>") if marked else ("<div>", "</div>")
        html = (f"<html><head><title>t</title></head><body><nav><ul><li><a href=/a>home</a><li><a href=/b>news</a></ul></nav>"
                f"{box[0]}<h1>{words[0]}</h1><p>{words[1]} &amp; <b>more</b>\n text<br>here.<p>{words[2]}.<script>x('</p>')</script>"
                f"{box[1]}<div class=\"comments\"><p>first!</p></div><footer>&copy; {words[3]}</footer></body></html>")
        return i, "u", html, f"{words[0]}\n\n{words[1]} & more text here.\n\n{words[2]}."

    pages = [page(i, i % 4 > 0) for i in range(80)]
    rows = [p[:3] for p in pages] + [(900, None, None), (901, "u", ""), (902, "u", "<p")]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == text for i, _, _, text in pages if i % 4)
    assert sum(got[i] == text for i, _, _, text in pages if i % 4 == 0) >= 18
    assert got[900] == got[901] == got[902] == ""
    assert not re.search("first!|home", "".join(got.values()))


def test_main_text_leaves_out_short_elements_of_long_articles():
    # Made-up pages with a button and an advert between many paragraphs.
    def page(i):
        parts = [f"{sentences('en', 100 * i + j)}, and so on." for j in range(30)]
        blocks = [f"<p>{p}</p>" for p in parts]
        blocks[10] += "<button>Share</button>"
        blocks[20] += '<div class="ad">Ad</div>'
        return (f"<body><nav><a href=/a>home</a></nav><article>{''.join(blocks)}</article>"
                f"<footer>{parts[0]}</footer></body>"), "\n\n".join(parts)

    model = train_extractor([page(i)[0] for i in range(40)])
    for html, text in map(page, range(40, 50)):
        assert main_text(html, model) == text


@pytest.mark.parametrize("other", ['nav class="main-menu"', 'div class="main-sidebar"', 'div id="main comments"',
                                   'article class="comment"'])
def test_main_text_without_parts_named_after_the_main_one(other):
    # Made-up pages, all of which have such a part.
    def page(i):
        parts = [f"{sentences('en', 50 * i + j)}, and so on." for j in range(6)]
        side = f"<{other}><ul><li><a href=/a>{parts[4][:30]}</a><li><a href=/b>{parts[5][:30]}</a></ul></{other.split()[0]}>"
        article = "".join(f"<p>{p}</p>" for p in parts[:4])
        return f"<body>{side}<article>{article}</article><footer>{parts[4]}</footer></body>", "\n\n".join(parts[:4])

    model = train_extractor([page(i)[0] for i in range(40)])
    for html, text in map(page, range(40, 60)):
        assert main_text(html, model) == text


def test_letters_of_a_text():
    assert _words("5² = 25, ½ Ⅷ _1") == []
    assert _words("हिन्दी Été l'eau") == ["हिन्दी", "été", "l", "eau"]


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    kept = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert {"doc_id", "text", "lang", "source", "n_chars", "taken"} <= set(kept.columns)
    assert 0.7 * docs.count() < kept.count() < docs.count()
