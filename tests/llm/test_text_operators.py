"""Text-corpus operators on small tables with nulls, repeats, ties and long texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from pathlib import Path
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from telemetra.llm import (
    exact_dedup, jaccard_join, key_filter, mixing, page_text, pieces, quality, secret_scan, token_files, toxicity, units,
)
from telemetra.llm.stored import table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud amber field winter paper light garden north silver music".split()


@pytest.fixture(scope="module", autouse=True)
def importable_on_workers(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("any"))
    spark.range(1).write.parquet(f"{path}/one.parquet")
    table(spark, path, "one")


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n) + np.random.default_rng(seed + 1).integers(0, 99, n).astype(str))


def documents(spark, texts, sources=("a",)):
    rows = [(i, t, "en", sources[i % len(sources)], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_exact_duplicates_with_nulls_and_repeated_rows(spark):
    rows = [(5, "a  b", None, None, 1), (3, "a\tb", None, None, 1), (3, "a\tb", None, None, 1), (9, None, None, None, 1),
            (8, "", None, None, 1), (None, "a b", None, None, 1), (7, "alone", None, None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = exact_dedup.exact_duplicates(docs).toPandas()
    digest = hashlib.sha256(b"a b").hexdigest()
    assert Counter(found["text_sha256"])[digest] == 4
    same = found[found["text_sha256"] == digest]
    assert set(same["keep_id"]) == {3} and set(same["group_size"]) == {4} and same["kept"].sum() == 1
    assert sorted(found[found["kept"]]["doc_id"]) == [3, 7, 8]
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_duplicates(docs).collect()) == [3, 7, 8]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_mixture_meets_targets_and_repeats_exactly(spark):
    texts = [prose(i, 5 + i % 40) for i in range(3000)] + [None, ""]
    docs = documents(spark, texts, ("a", "b", None, "a", "a"))
    first = mixing.mixture(docs).orderBy("doc_id").toPandas()
    assert first.equals(mixing.mixture(docs.repartition(5)).orderBy("doc_id").toPandas())
    assert (first["taken"] <= 2 * first["size"]).all()
    per = first.groupby("target").agg(taken=("taken", "sum"), size=("size", "sum"))
    assert abs(per.index.to_numpy().sum() - 1.5 * first["size"].sum()) < 1e-3
    assert (abs(per["taken"] - per.index) < 0.02 * per.index).all()
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mixture(docs.limit(0)).count() == 0


def near_copies() -> list[str | None]:
    """Originals, copies with a few words changed, documents sharing a passage, and odd ones."""
    passage, texts = prose(900, 30), []
    for i in range(12):
        words = prose(i * 10, 60 + i).split()
        texts += [" ".join(words), " ".join([*words[:-2], "changed", "end"]), " ".join(words).upper(),
                  " ".join(["new", *words[3:]]), prose(i * 10 + 5, 25) + " " + passage]
    return [*texts, None, "", " \n ", "one two", "One  two", "one", "x y z w v", "x y z w v"]


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_join_matches_brute_force(spark):
    texts = near_copies()
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = jaccard_join.similar_documents(documents(spark, texts)).orderBy("doc_id").toPandas()
    assert found["component_id"].tolist() == root
    assert found["n_shingles"].tolist() == [len(s) for s in sets]
    kept = jaccard_join.drop_similar_documents(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert jaccard_join.similar_documents(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 100])
def test_shingle_frequencies_match_a_plain_count(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(jaccard_join, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(jaccard_join, "MOST_CODES", 50)
    texts = [prose(1, 30)] * 3 + [prose(2, 40), "", " ", "one", "one", prose(4, 20)] + [prose(3, 9)] * 600
    found = jaccard_join._frequencies(documents(spark, texts).repartition(3))
    plain = Counter(int(h) for hashes in jaccard_join.shingle_hashes(texts) for h in hashes)
    tiers = found.tier(np.array(list(plain), np.uint64))
    assert tiers.tolist() == [sum(n >= least for least in jaccard_join.TIERS) for n in plain.values()]
    assert set(tiers) == {0, 1, 4}
    assert not jaccard_join._frequencies(documents(spark, [])).tier(np.arange(9, dtype=np.uint64)).any()


def test_shingles_that_occur_once_stay_apart_among_many_repeated_ones(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TIER_BITS", 1 << 10)
    monkeypatch.setattr(jaccard_join, "BUCKET_BYTES", 20_000)
    twice, once = [prose(i, 300) for i in range(40)], [prose(i, 300) for i in range(100, 140)]
    found = jaccard_join._frequencies(documents(spark, twice + twice + once))
    assert (found.tier(np.concatenate(jaccard_join.shingle_hashes(twice))) > 0).all()
    assert (found.tier(np.concatenate(jaccard_join.shingle_hashes(once))) == 0).mean() > 0.5


def test_sets_are_taken_only_from_texts_that_may_link(spark, monkeypatch):
    rows, stored = {}, jaccard_join.stored

    def counted(df, name):
        rows[name] = (found := stored(df, name)).count()
        return found

    monkeypatch.setattr(jaccard_join, "stored", counted)
    common = [prose(i, 20) for i in range(4)]  # each text is made of passages that others have too
    texts = [" ".join(common[j] for j in range(4) if j != i) + " " + prose(100 + i, 12) for i in range(4)]
    apart = [f"{common[i % 4]} {common[(i + 1 + i // 4) % 4]}" for i in range(8)]
    found = jaccard_join.similar_documents(documents(spark, apart + [prose(50, 300), prose(50, 300) + " end"] + texts))
    assert [r.component_id for r in found.orderBy("doc_id").collect()][8:10] == [8, 8]
    assert rows["regions"] > 3
    assert rows["shingle-sets"] < 10


@pytest.mark.parametrize("size", [5, 60, 64, 70, 130, 1000])
def test_sketches_never_rule_out_a_link(spark, size):
    random, rows = np.random.default_rng(size), []
    for _ in range(40):
        values = random.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        one, other = (jaccard_join.ShingleSet(values[:size]),
                      jaccard_join.ShingleSet(values[random.integers(0, size // 3 + 1):size + random.integers(0, size // 3 + 1)]))
        both = len(np.intersect1d(one.values, other.values))
        rows.append((one.size, one.sketch().tolist(), other.size, other.sketch().tolist(),
                     100 * both >= 75 * (one.size + other.size - both)))
    pairs = spark.createDataFrame(rows, "a int, b array<long>, c int, d array<long>, linked boolean")
    found = pairs.select("linked", jaccard_join._may_link("a", "b", "c", "d").alias("may")).collect()
    assert any(r.linked for r in found)
    assert all(r.may for r in found if r.linked)


def test_key_filter_finds_every_chosen_key(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "PART_KEYS", 1000)
    found = key_filter.key_filter(spark.range(-2000, 3000).toDF("key"))
    assert found.has(np.arange(-2000, 3000)).all()
    assert found.has(np.arange(3000, 13000)).mean() < 0.02
    assert not key_filter.key_filter(spark.range(0).toDF("key")).has(np.arange(9)).any()


def test_remembered_units_stay_few_and_right(monkeypatch):
    monkeypatch.setattr(units, "MOST_UNITS", 20)
    learned = []

    def encode(new):
        learned.extend(new)
        return [[len(unit), *unit.encode()] for unit in new]

    memo = units.UnitMemo(encode)
    for i in range(50):
        texts = [["often", f"once{i}", "often"], [], [f"and{i}", "also"]]
        assert [ids.tolist() for ids in memo.ids(texts)] == [[x for unit in text for x in (len(unit), *unit.encode())] for text in texts]
        assert len(memo._codes) <= 24
    assert learned.count("often") == learned.count("also") == 1


def test_classifiers_separate_held_out_texts():
    noise = [re.sub(" ", "### ", prose(i, 30)) for i in range(300)]
    clean = [prose(i, 30) for i in range(1000, 1300)]
    labels = np.array([0, 1] * 200)
    mixed = [t for pair in zip(noise, clean, strict=True) for t in pair]
    good = quality.scores(quality.train(mixed[:400], labels), [*mixed[400:], ""])
    assert ((good[:-1] >= 0.7) == np.array([0, 1] * 100)).mean() > 0.95
    # Insults made up for the test, one per text.
    rude = [t.replace(" ", f" {w} ", 1) for t, w in zip(clean, ["idiot", "moron", "scum"] * 100, strict=True)]
    mixed = [t for pair in zip(clean, rude, strict=True) for t in pair]
    bad = toxicity.scores(*toxicity.train(mixed[:400], labels), [*mixed[400:], ""])
    assert ((bad[:-1] >= 0.7) == np.array([0, 1] * 100)).mean() > 0.95


def test_long_clean_texts_are_not_toxic_and_one_abusive_passage_counts():
    # Insults made up for the test; one clean text in forty has one too.
    clean = [prose(i, 120) for i in range(2000)]
    rude = [prose(i, 60) + " you idiot, worthless scum, shut up moron " + prose(i + 1, 60) for i in range(5000, 5200)]
    odd = [t + " idiot" if i % 40 == 0 else t for i, t in enumerate(clean)]
    model = toxicity.train(odd[:1000] + rude[:100], np.array([0] * 1000 + [1] * 100))
    joined = ["\n".join(clean[i:i + 200]) for i in range(1000, 1800, 50)]
    assert min(map(len, joined)) > 100_000
    assert (toxicity.scores(*model, joined) < 0.7).all()
    assert (toxicity.scores(*model, [t + "\n" + r for t, r in zip(joined, rude[100:], strict=False)]) >= 0.7).all()
    assert (toxicity.scores(*model, rude[100:]) >= 0.7).all()


def test_classifiers_without_labels_or_rows(spark):
    docs = documents(spark, ["some text", None, ""])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scores in (quality.quality_scores, toxicity.toxicity_scores):
        assert all(0 <= r.score <= 1 for r in scores(docs, none).collect())
        assert scores(docs.limit(0), none).count() == 0


def test_secret_spans(spark):
    # Credentials made up for the test.
    texts = ["é password = 'hunter2hunter2' x", "token=secret:abc", "AKIA" + "Q" * 16, "0123456789abcdef" * 2, None, "",
             "auth header: Zk3vQ9xT7bLm2RwY8pHs and session example_example_1"]
    found = secret_scan.secret_report(documents(spark, texts)).orderBy("doc_id").toPandas()
    assert found["spans"].tolist()[:6] == ["assign:2:28", "", "access:0:20", "hex:0:32", "", ""]
    assert found["spans"][6] == "novel:13:33"
    assert found["base_sha256"][0] == hashlib.sha256(b"assign:2:28").hexdigest()


def test_repeated_and_hexadecimal_keys_are_secrets():
    # Keys made up for the test.
    draw = np.random.default_rng(5)
    key, code = ("".join(draw.choice(list(letters), n)) for letters, n in (
        ("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", 32), ("0123456789ABCDEF", 128)))
    for text, value in ((f"auth {key} and again auth {key}", key), (f"auth id={key} and again auth {key}", key),
                        (f"private key {code}", code)):
        assert [(kind, end) for kind, _, end, _ in secret_scan.find_spans(text)] == [
            ("novel", m.end()) for m in re.finditer(value, text)]
    assert not secret_scan.find_spans("session " + "example_1_" * 9)


def test_pattern_spans_match_a_plain_search_in_texts_full_of_secrets():
    # All keys and words are made up for this test.
    pick = random.Random(3)
    parts = ["password = hunter2hunter2", "token:AKIA" + "Q7" * 9, "AKIA" + "Z4" * 8, "session 9f" + "c3" * 20, "plain words",
             "auth key Zx81kQp07LmWv3TyUc5R", 'api_key="' + "e1" * 16 + '"', "secret=short", "é\U0001F600"]
    for size in (0, 1, 5, 400):
        text = " ".join(pick.choice(parts) for _ in range(size))
        plain = [("assign", m.start(), m.end()) for m in re.finditer(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 8]
        plain += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 16]
        plain += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 32]
        found = [s[:3] for s in secret_scan.find_spans(text)]
        assert sorted(s for s in found if s[0] != "novel") == sorted(plain)
        novel = [s for s in found if s[0] == "novel"]
        assert not any(a < y and x < b for _, a, b in novel for _, x, y in plain)
        assert len(novel) > 10 or size < 400


def test_page_text_without_article_element(spark):
    page = ("<html><head><title>T</title></head><body><div id='top' class='site-header'>Top</div><div class='content'>"
            "<h2>He<b>ad</b></h2><p>One {} &amp; two<br>three</p><div>Read more</div><div class='user-comments'>nice</div></div>"
            "<script>if (a < b) x('<p>');</script><footer>end")
    rows = [(i, f"http://a.example/{i}", page.format(prose(i, 9))) for i in range(4)] + [(8, None, None), (9, "x", "")]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Head One {prose(i, 9)} & two three" for i in range(4)] + ["", ""]
    assert found[0].n_chars == len(found[0].text)


@pytest.mark.parametrize("wrapper", [
    "<div class='content has-sidebar'>{}</div>", "<article class='post no-comments'>{}</article>", "<form id='aspnetForm'>{}</form>",
    "<div class='widget'><article>{}</article></div>", "<form><div class='layout-sidebar-right'><main>{}</main></div></form>"])
def test_page_text_within_wrappers_called_like_asides(spark, wrapper):
    page = ("<body><nav>Home</nav>" + wrapper.format("<h1>Head</h1><p>{}</p><div class='comment-list'>" + "nice " * 90 + "</div>")
            + "<div class='sidebar-left'>More</div></body>")
    rows = [(i, f"http://a.example/{i}", page.format(prose(i, 9))) for i in range(4)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == [f"Head {prose(i, 9)}" for i in range(4)]


@pytest.mark.parametrize("part", [
    "<svg-icon></svg-icon>", "<svg width='1'/>", "<title-bar></title-bar>", "<svg><path/></svg>", "<p class='notice'>Read the terms</p>",
    "<p class=ad>Buy <b>now</b>", "<span class='advert'><span>Buy</span> now</span>", "<img class='ad'>", "<ul><li class='share'>Share</ul>",
    "<p class='ad'>Buy<div></div>", "<a class='related'>More</a>"])
def test_page_text_without_asides_of_any_element(spark, part):
    page = f"<article><h1>Head</h1><p>One</p>{part}<p>Two</p><span>and</span> three</article>"
    assert page_text.Outline(page).main_text(None, set()) == "Head One Two and three"


def test_page_text_of_deep_and_unclosed_elements(spark):
    rows = [(1, "http://deep.example/", "<body>" + "<div>" * 3000 + "Deep"),
            (2, "http://rows.example/", "<body><table>" + "<tr><th>a<td>b<table><tr><td>c</table>" * 1500 + "</table>")]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == ["Deep", " ".join(["a b c"] * 1500)]
    outline = page_text.Outline(rows[1][2])
    assert len({parent for _, parent, name, _ in outline.nodes if name == "tr"}) == 1501


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 24])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_token_files_hold_the_tokenizers_ids(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b \n c\t d", None, "", "it's 'ok' x,y!! ", " lead", prose(1, 20_000), "日本 語  z", "a\0b c",
             "a<|endoftext|> b", "<|endoftext|>", "plain again"]  # end marks within texts, made up for the test
    token_files.write_tokens(documents(spark, texts).repartition(3), f"{scratch_dir}/tokens", path)
    found = token_files.read_tokens(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect()
    start, plain = 0, Tokenizer.from_file(path)
    for row, text in zip(found, texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_of_letters_go_straight_to_the_model(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, plain, split = token_files.TextEncoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path), []
    encode = encoder._plain
    monkeypatch.setattr(encoder, "_plain", lambda units: split.extend(units) or encode(units))
    texts = [prose(1, 2000), "One line.\nAnother\nlast, one", "In été,\nstraße (ºª µ)\n\nΑθήνα Привет, don't x² a1 b_c", "a!\x1c b\n\n\nc \n d\u3000e\tf  g\u00a0h", "ǅ ʰa ԯ ͿA е́ж"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert not any(re.fullmatch(" ?[A-Za-z]+", unit) for unit in split)


def test_pieces_equal_the_library_even_in_chunks(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    giants = [prose(2, 25_000), "ab" * 70_000, "the" * 50_000 + " x " + "=" * 3000]
    texts = [prose(1, 300), "  a  b\n", None, "", "日本語 é 😀", *giants]
    found = pieces.encode_documents(documents(spark, texts), path).orderBy("doc_id", "part").collect()
    assert all(r.exact for r in found)
    assert max(r.part for r in found) >= 1
    for i, text in enumerate(texts):
        assert [x for r in found if r.doc_id == i for x in r.ids] == library.encode(text or "")
