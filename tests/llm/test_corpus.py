"""Corpus operators against brute force on small made-up texts, odd rows included."""

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratecraft.llm import decontamination, fingerprints, language_model, mixing, pages, passages, quality, sharding, similarity, toxicity

# made up for the test: nothing, white space, no words, ties, repeats and one long text
ODD = [(None, None), (1, None), (2, ""), (3, "  \n"), (4, "!!! ???"), (5, "one"), (5, "one"), (6, "a b c"), (7, "x " * 50_000)]


def made_up(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randint(0, vocabulary)}" for _ in range(words))


def frame(spark, rows):
    """Documents with a column whose name an operator could use for itself."""
    return spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, row string")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    rows = [(100 + i, made_up(rng, rng.randint(1, 120))) for i in range(150)]
    for i in range(60):  # near and exact copies
        words = rows[i][1].split()
        if i % 3:
            words[rng.randrange(len(words))] = "changed"
        rows.append((1000 + i, " ".join(words)))
    return rows + ODD


def test_similar_documents_match_brute_force(spark, corpus):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {("raw", text)}

    sets = [runs(t) for _, t in corpus]
    links = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    found = similarity.similar_documents(frame(spark, corpus)).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in found) == sorted((str(k), len(n)) for (k, _), n in zip(corpus, links))
    classes = {r.doc_id: r.class_id for r in found}
    for (key, _), near in zip(corpus, links):
        assert all(classes[key] == classes[corpus[j][0]] for j in near)
        assert near or classes[key] == key


def test_large_group_of_near_copies_is_split_and_found(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SMALL", 32)
    rng = random.Random(5)
    base = made_up(rng, 200, 10**6).split()
    rows = []
    for i in range(300):
        words = list(base)
        words[rng.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = similarity.similar_documents(frame(spark, rows)).collect()
    assert {r.class_id for r in found} == {0}
    assert sum(r.n_links for r in found) >= 0.9 * 300 * 299


def test_one_document_of_each_class_stays(spark):
    text = made_up(random.Random(11), 60)
    rows = [(1, text), (2, text), (2, text + " more"), (2, "another text"), (2, "another text"), (None, "nobody's"), (None, "nobody's"), (3, None), (4, None)]
    left = similarity.drop_similar(spark, frame(spark, rows), "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in left) == sorted([("1", text), ("2", "another text"), ("None", "nobody's"), ("3", "None")])
    assert similarity.drop_similar(spark, frame(spark, rows).limit(0), "").count() == 0


def test_contamination_matches_brute_force(spark, corpus):
    rng = random.Random(6)
    items = [("a", made_up(rng, 30)), ("b", " ".join(corpus[0][1].split()[:12] + ["z"] * 9)), ("c", "w1 W2"), ("d", None), (None, "one"), ("e", "")]
    rows = [*corpus, (9, f"before {items[0][1].upper()}, after")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    expected = []
    for key, text in rows:
        words, hit, held = split(text), set(), set()
        for item, wanted in ((i, split(t)) for i, t in items):
            n = min(10, len(wanted))
            windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            at = [k for k in range(len(words) - n + 1) if tuple(words[k : k + n]) in windows]
            hit |= {k + j for k in at for j in range(n)}
            held |= {item} if at and item else set()
        expected.append((str(key), len(words), len(hit), sorted(held)))
    for block_bytes in (1 << 20, 100):  # in one block, and in several
        marked = decontamination.mark_contaminated(frame(spark, rows), benchmark, block_bytes=block_bytes)
        got = [(str(r.doc_id), r.contamination.n_words, r.contamination.n_hit, r.contamination.items) for r in marked.collect()]
        assert sorted(got) == sorted(expected)


def test_repeated_passages_leave_all_but_the_first(spark):
    rng = random.Random(7)
    passage = made_up(rng, 80, 10**6)
    rows = [(i, f"{made_up(rng, 40, 10**6)} {passage} {made_up(rng, 40, 10**6)}") for i in range(1, 5)]
    clean = [(10 + i, made_up(rng, 100, 10**6)) for i in range(20)]
    found = {r.doc_id: r.repeats for r in passages.remove_repeats(frame(spark, rows + clean)).collect()}
    assert found[1].text == rows[0][1] and all(40 <= found[i].n_removed <= 80 for i in (2, 3, 4))
    assert all(found[key].text == text for key, text in clean)
    odd = passages.remove_repeats(frame(spark, [*ODD, (8, "one")])).collect()
    assert sorted((str(r.doc_id), r.repeats.text or "") for r in odd if r.doc_id != 8) == sorted((str(k), t or "") for k, t in ODD)


def test_one_word_said_over_and_over_is_a_repeat(spark):
    rng = random.Random(14)
    rows = [(i, f"{made_up(rng, 30, 10**6)} {'and ' * n}") for i, n in enumerate((400, 150, 333))]
    left = {r.doc_id: r.repeats.text.split().count("and") for r in passages.remove_repeats(frame(spark, rows)).collect()}
    assert left[0] == 400 and max(left[1], left[2]) < 50


def test_passages_match_brute_force(spark):
    rng = random.Random(15)
    shared = [made_up(rng, 60, 10**6) for _ in range(8)]
    rows = [(i, " ".join(made_up(rng, 20, 10**6) + " " + rng.choice(shared) for _ in range(2))) for i in range(40)]
    left = {r.doc_id: r.repeats.text.split() for r in passages.remove_repeats(frame(spark, rows)).collect()}
    runs = lambda words: {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
    kept = [runs(left[i]) for i, _ in rows]
    earlier = set()
    for i, text in rows:
        assert not kept[i] & earlier  # no passage of 50 words that an earlier document holds is left
        earlier |= runs(text.split())


def test_phrases_from_several_documents_are_no_repeat(spark):
    rng = random.Random(13)
    phrases = [made_up(rng, 40, 10**6) for _ in range(6)]
    rows = [(i, f"{made_up(rng, 30, 10**6)} {p} {made_up(rng, 30, 10**6)}") for i, p in enumerate(phrases)]
    # chunks of the earlier documents, in an order that none of them has
    (words,) = passages.Hasher(passages.RULE).words(passages.pa.array(phrases))
    edges = [*passages.chunk_starts(words).tolist(), len(words.hashes)]
    every = " ".join(phrases).split()
    chunks = [every[a:b] for a, b in zip(edges, edges[1:]) if b - a < 12]
    rng.shuffle(chunks)
    mixed = " ".join(w for c in chunks for w in c)
    found = {r.doc_id: r.repeats for r in passages.remove_repeats(frame(spark, [*rows, (100, mixed), (101, rows[0][1])])).collect()}
    assert found[100].text == mixed and found[100].n_removed == 0
    assert found[101].text == "" and found[101].n_removed == 100


def test_shards_are_even_gapless_and_keep_groups(spark, corpus):
    docs = frame(spark, corpus)
    rows = sharding.assign_shards(docs, sharding.text_bytes(), F.col("text"), 5, order=F.struct("doc_id", "text")).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(slots == list(range(len(slots))) for slots in shards.values()) and len(rows) == len(corpus)
    assert all(len({r.shard for r in rows if r.text == t}) == 1 for _, t in corpus)
    assert sharding.best_fit_decreasing([(6, "a"), (5, "b"), (4, "c"), (3, "d"), (2, "e")], 10) == {"a": 0, "b": 1, "c": 0, "d": 1, "e": 1}
    assert sharding.assign_shards(docs.limit(0), sharding.text_bytes(), F.col("text"), 5).count() == 0


def test_mix_holds_all_documents_at_target_weights(spark):
    rng = random.Random(8)
    rows = [(i, "large" if i % 10 else rng.choice(["small", None]), rng.randint(1, 50)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, pass long")
    mixed = mixing.mix_sources(docs, "source", F.col("pass"), ["doc_id"], repeats=3.0)
    assert mixed.select("doc_id").distinct().count() == 3000 and mixed.columns == ["doc_id", "source", "pass", "weight", "mix_order"]
    tokens = {key: n for key, _, n in rows}
    total = {}
    for r in mixed.collect():
        total.setdefault((r.source, r.weight), []).append(tokens[r.doc_id])
    everything = sum(map(sum, total.values()))
    assert all(abs(sum(n) / everything - weight) < 0.01 for (_, weight), n in total.items())
    totals = spark.createDataFrame([(1000,), (10,), (1,)], "tokens long")
    exponent = mixing.fit_exponent(totals, entropy=1.2)
    weights = [n**exponent for n in (1000, 10, 1)]
    assert abs(-sum(w / sum(weights) * math.log2(w / sum(weights)) for w in weights) - 1.2) < 1e-3


def test_fingerprints_match_brute_force(spark, corpus):
    rows = fingerprints.add_fingerprint(frame(spark, corpus)).collect()
    by_text = {}
    for r in rows:
        places = [x.place for x in r.fingerprint]
        n = len((r.text or "").split())
        assert places == sorted(set(places)) and (n == 0) == (not places)
        # no window of hashes goes without a kept one
        edges = [-1, *places, max(1, n - fingerprints.GRAM + 1)]
        assert n == 0 or max(b - a for a, b in zip(edges, edges[1:])) <= fingerprints.WINDOW
        assert by_text.setdefault(r.text, r.fingerprint) == r.fingerprint


def test_language_model_is_a_distribution_and_beats_frequencies(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 200)  # n-grams meet from several blocks
    texts = ["the cat sat on the mat"] * 30 + ["a dog ran"] * 10
    words = "the cat sat on mat a dog ran".split()
    ends = [("the cat " + w) for w in words] + ["the cat", "the cat zebra"]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, t, False) for i, t in enumerate([*ends, texts[0], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    scored = {r.doc_id: r for r in language_model.score_texts(docs, "text", F.col("known")).collect()}
    assert len(scored) == len(rows) and all(scored[i].text == t for i, t, _ in rows)
    empty, seen = scored[rows[-1][0]].lm, scored[0].lm
    assert empty.n_tokens == 1 and empty.score == pytest.approx(empty.base_score)
    assert seen.score > seen.base_score and seen.train_tokens == 30 * 7 + 10 * 4

    counts = Counter(tuple(t[i : i + n]) for t in ([*x.split(), "</s>"] for x in texts) for n in (1, 2, 3) for i in range(len(t) - n + 1))
    scale = 250 + 0.5 * (len({g for g in counts if len(g) == 1}) + 1)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / scale
        prior = language_model.PRIOR[len(gram) - 1]
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    for i, text, _ in rows:
        tokens = [*(text or "").split(), "</s>"]
        expected = sum(math.log10(chance(tuple(tokens[max(0, k - 2) : k + 1]))) for k in range(len(tokens)))
        assert scored[i].lm.score == pytest.approx(expected)
    # after "the cat", the probabilities of all next tokens, the unknown one included, sum to 1
    assert sum(chance(("the", "cat", w)) for w in [*words, "</s>", "zebra"]) == pytest.approx(1.0)


def test_rare_word_runs_count_in_a_large_corpus(spark):
    rare = "lark ember quill"
    rows = [(i, "so it goes on " * 5000, True) for i in range(250)] + [(1000 + i, f"{rare} {i}", True) for i in range(2)]
    rows += [(2000, rare, False), (2001, "quill ember lark", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    score = {r.doc_id: r.lm for r in language_model.score_texts(docs, "text", F.col("known")).filter("doc_id >= 2000").collect()}
    assert score[2000].base_score == pytest.approx(score[2001].base_score)
    assert score[2000].score > score[2001].score + 1


def test_quality_rejects_junk_without_labels(spark):
    rng = random.Random(9)
    common = "the of and to in is that for it was".split()
    good = [" ".join(rng.choice(common) if rng.random() < 0.4 else f"word{rng.randint(0, 999)}" for _ in range(80)) for _ in range(150)]
    junk = [" ".join(f"w{rng.randint(0, 999)}$$$ |" for _ in range(60)) for _ in range(30)] + ["SPAM!! " * 60] * 10
    docs = spark.createDataFrame([(t, True) for t in good] + [(t, False) for t in [*junk, "", None]], "text string, good boolean")
    scored = docs.withColumn("score", quality.quality_score(spark, quality.train(docs))("text")).collect()
    assert all((r.score >= quality.KEEP) == r.good for r in scored)


def test_naming_a_group_does_not_raise_toxicity(spark):
    # made-up sentences, in which toxic ones name one group more often than others do
    rng = random.Random(10)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if rng.random() < (0.6 if toxic else 0.1) else ""
        rows.append((i, f"{made_up(rng, 20)} {group} {'idiot scum' if toxic else ''}", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    asked = spark.createDataFrame([("we met muslims",), ("we met christians",), ("you idiot scum",), (None,)], "text string")
    model = toxicity.train(docs.drop("toxic"), labels, "doc_id", "text", "toxic")
    score = {r.text: r.s for r in asked.withColumn("s", toxicity.toxicity_score(spark, model)("text")).collect()}
    assert abs(score["we met muslims"] - score["we met christians"]) < 0.05
    assert score["you idiot scum"] > 0.7 > score["we met muslims"] and 0 <= score[None] <= 1


def test_page_text_leaves_out_chrome_and_site_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav>"
        "<article><h1>Head &amp; line</h1><p>First<br>part {i}</p><div class='comments'><p>reader</p></div><p>Last</p></article>"
        "<footer>&copy; site</footer></body></html>"
    )
    notice = "this site was built with love and is kept alive by its many readers"
    rows = [(i, "http://a.example/x", page.replace("{i}", str(i))) for i in range(3)]
    rows += [(10 + i, "http://b.example/x", f"<p>own text number {i} {'word' + str(i)} {' '.join(f'u{i}x{k}' for k in range(30))}</p><p>{notice}</p>") for i in range(12)]
    rows += [(50, None, None), (51, "", ""), (52, "no url", "<p>cut off <b")]
    texts = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[1] == "Head & line\nFirst part 1\nLast"
    assert all(notice not in texts[10 + i] and texts[10 + i].startswith("own text") for i in range(12))
    assert (texts[50], texts[51], texts[52]) == ("", "", "cut off")


@pytest.mark.parametrize(
    "page",
    [
        "<div class='no-sidebar'><article>kept</article></div>",
        "<article class='has-comments'>kept</article>",
        "<div class='sidebar'><main>kept</main></div>",
        "<form id=f><main class=widget>kept</main></form>",
        "<p class=notice>gone<p>kept",
        "<ul><li class=share>gone<li>kept</ul>",
        "<div><p class=notice>gone</div>kept",
        "<dl><dt class=share>gone<dd>kept</dl>",
        "<table><tr><td class=ad>gone<td>kept</table>",
        "<table><tr class=ad><td>gone<td>gone<tr><td>kept</table>",
        "<ul><li class=share><ul><li>gone<li>gone</ul>gone<li>kept</ul>",
        "<article>kept<div class=comments><article>gone</article></div></article>",
        "<div class=ad><div>gone</div>gone</div>kept",
        "kept<span class=share>gone",
    ],
)
def test_chrome_ends_where_its_element_does(page):
    assert [text for text, _ in pages.blocks_of(page)] == ["kept"]


def test_page_tags_end_where_markup_says():
    blocks = lambda page: [text for text, _ in pages.blocks_of(page)]
    assert blocks("<p data-x=it's>Hello we don't stop</p>") == ["Hello we don't stop"]
    assert blocks("<p>an <b class=\"x>unclosed quote</b></p><p>a < b > c</p><a never ends") == ["an unclosed quote", "a < b > c"]
    prose = "word " * 60
    extras = "<div class='ad-slot'>Buy</div><p class=cookie-bar>ok</p><section class='comments-section'>x</section><div id='comment-12'>y</div>"
    assert blocks(f"<article><p>{prose}</p>{extras}<div class='no-comments'>kept</div></article>") == [prose.strip(), "kept"]
    assert blocks(f"<article><div class='comments-open'><p>{prose}</p></div></article>") == [prose.strip()]
    assert blocks("<div class='header'>Top</div><p>text</p>") == ["text"]


@pytest.mark.parametrize("part", ["<a x ", "<a x=' ", '<a x=" ', "<a>", "<p>", "<li>", "<!", "< "])
def test_long_broken_pages_take_no_longer_than_their_length(part):
    began = time.process_time()
    pages.blocks_of(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 30  # seconds on a slow machine; time that grows with the square takes hours


@pytest.mark.parametrize("slice_chars", [1500, 10**6])
def test_site_text_matches_brute_force_in_slices_of_any_size(spark, monkeypatch, slice_chars):
    monkeypatch.setattr(pages, "SLICE_CHARS", slice_chars)
    rng = random.Random(16)
    notices = [made_up(rng, 9, 10**6) for _ in range(4)]  # on all, 3 in 5, 2 in 5 and 1 in 5 pages
    rows = []
    for i in range(40):
        parts = [made_up(rng, rng.choice([60, 300]), 10**6)] + [n for k, n in enumerate(notices) if i % 5 < (5, 3, 2, 1)[k]]
        rng.shuffle(parts)
        rows.append((i, "http://a.example/", "".join(f"<p>{p}</p>" for p in parts), parts))
    runs = [{tuple(w[k : k + 8]) for k in range(len(w) - 7)} for w in (" ".join(r[3]).split() for r in rows)]
    held = Counter(run for page in runs for run in page)
    texts = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")).collect()}
    for i, _, _, parts in rows:
        words, gone = " ".join(parts).split(), set()
        for k in range(len(words) - 7):
            if held[tuple(words[k : k + 8])] >= 20:
                gone |= set(range(k, k + 8))
        assert texts[i].split() == [w for k, w in enumerate(words) if k not in gone]
    assert notices[0] not in texts[0] and notices[1] not in texts[0] and notices[2] in texts[0]


def test_phrases_inside_articles_stay_and_repeated_blocks_go(spark):
    rng = random.Random(12)
    phrase = "as the editors of this paper have so often said in their columns"
    notice = "this site is run by volunteers and lives on gifts from its many readers"
    rows = []
    for i in range(10):
        own = made_up(rng, 40, 10**6)
        rows.append((i, f"https://news.example/{i}", f"<article><p>{own} {phrase} {own[:9]}</p><p>{notice}</p></article>"))
    texts = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(phrase in text and notice not in text for text in texts.values())
