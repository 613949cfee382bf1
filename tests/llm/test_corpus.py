"""Corpus operators against brute force, exact round trips and held-out accuracy, on small and odd rows.

All texts here are made up for the tests, personal data and markup included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from tarmac.llm import (decontamination, exact_duplicates, language, main_text, mixing, near_duplicates, personal_data, quality,
                        repeated_passages, token_files)
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string"
WORDS = "amber basil cedar delta ember fable grove haven inlet jumbo karma lemon maple noble ocean pearl quilt river solar tulip".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, short, blank and null texts, a repeated row and clashing column names."""
    long, passage = prose(1, 400), prose(2, 30)
    words = long.split()
    near = " ".join([*words[:200], "changed", *words[201:]])
    texts = [long, near, long, "one", "ONE", "one two", "", " \n\t ", None, passage + " " + prose(3, 50), prose(4, 60) + " " + passage,
             "ab " * 300, "ab " * 200 + "é" * 60, "é" * 80, prose(5, 5000), prose(6, 40) + " a  b \n c <|endoftext|> d"]
    made = [(i * 3 + 1, text, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", "x", None) for i, text in enumerate(texts)]
    return [*made, made[0], (None, "no id", "en", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def with_id() -> list[tuple[int, str | None]]:
    return [(row[0], row[1]) for row in rows() if row[0] is not None]


def test_near_duplicates_match_all_pairs(docs, empty):
    def shingles(text, n=3):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = {i: shingles(text) for i, text in with_id()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs, shingle=3, percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == sorted(
        (i, len(sets[i]), group[i], group[i] == i) for i, _ in with_id())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_edited_copies_are_linked_through_the_text_they_were_made_of(spark):
    words, draw = prose(7, 300).split(), random.Random(8)
    made = [(500, " ".join(words))]
    for i in range(1000):
        copy = list(words)
        for k in draw.sample(range(2, 298, 4), 5):  # 0.90 alike with the text, about 0.82 with each other
            copy[k] = f"edit{i}x{k}"
        made.append((i if i < 500 else i + 1, " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string").repartition(8), shingle=3, percent=85)
    assert {r.component_id for r in found.collect()} == {0}


def test_alike_documents_are_linked_whichever_is_the_centre(spark):
    """Chains: each text is alike with its neighbours only, all share most buckets."""
    words, made = prose(9, 400).split(), []
    for i in range(40):
        made.append((i, " ".join(words)))
        for k in range(5):
            words[(i * 5 + k) * 4 % 400 + 1] = f"edit{i}x{k}"
    sets = [{tuple(t.split()[k:k + 3]) for k in range(398)} for _, t in made]
    alike = [100 * len(a & b) >= 85 * len(a | b) for a, b in zip(sets, sets[1:])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), shingle=3, percent=85)
    assert all(alike) and {r.component_id for r in found.collect()} == {0}


def test_exact_duplicates_keep_the_largest_id(docs, empty):
    texts = [(i, text or "") for i, text in with_id()]
    want = [(i, max(j for j, t in texts if t == text), sum(t == text for _, t in texts), hashlib.sha256(text.encode()).hexdigest()) for i, text in texts]
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == sorted(want)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("frequent", [1, 3, repeated_passages.FREQUENT])
def test_repeated_passages_match_a_scan_of_all_strings(docs, empty, frequent):
    seen: dict[bytes, int] = {}
    texts = sorted((i, (text or "").encode()) for i, text in with_id())
    for i, text in texts:
        for at in range(len(text) - 49):
            seen.setdefault(text[at:at + 50], i)
    want = []
    for i, text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for at in range(len(text) - 49):
            if seen[text[at:at + 50]] < i:
                gone[at:at + 50] = True
        want.append((i, len(text), int(gone.sum()), bytes(b for b, g in zip(text, gone) if not g)))
    found = repeated_passages.remove_repeats(docs, frequent).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept_text)) for r in found) == sorted(want)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_a_common_phrase_spreads_over_buckets():
    """The phrase is in every text, with different text around it, and is too short to be cut."""
    made = [hashlib.sha256(b"%d" % i).hexdigest()[:45] + "a phrase of forty-five bytes in every text .." + hashlib.sha256(b"-%d" % i).hexdigest()[:45] for i in range(2000)]
    module, parts = repeated_passages, 16
    packed = [row for k in (0, 1000) for row in module._pack([pa.RecordBatch.from_pydict({"doc_id": list(range(k, k + 1000)), "text": made[k:k + 1000]})])]
    sent = pa.Table.from_batches(list(module._send_anchors(parts, packed)))
    shared = [row for p in range(parts) for row in module._find_shared(500, sent.filter(pc.equal(sent["part"], p))).to_pylist()]
    rows = [row | {"found": [x for x in shared if x["slice_id"] == row["slice_id"]]} for batch in packed for row in batch.to_pylist()]
    stretches = module._send_stretches(parts, [pa.RecordBatch.from_pylist([row]) for row in rows])
    sizes = np.zeros(parts)
    for row in (row for batch in stretches for row in batch.to_pylist()):
        sizes[row["part"]] += len(row["texts"])
    assert 0 < sizes.max() < 0.2 * sizes.sum()


def test_token_files_round_trip(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, want = 0, []
    for i, text in sorted(with_id(), key=lambda row: row[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_index(docs).collect())) == want
    assert token_files.token_index(empty).count() == 0


def test_copies_of_a_text_that_fill_blocks_of_their_own(spark, tmp_path):
    made = [(1, prose(1, 5))] + [(2, prose(2, 60))] * 3 + [(3, prose(3, 5))]
    token_files.write_tokens(spark.createDataFrame(made, "doc_id long, text string"), str(tmp_path / "tokens"), block_tokens=50)
    found = sorted(token_files.read_token_index(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [1, 2, 2, 2, 3]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(5)]


@pytest.mark.parametrize("ids", [[0], [5] * 9, list(range(70_000)), [3, 100_000, 3, 7]])
def test_coding_is_exact(ids):
    block = token_files.encode(np.array(ids, np.uint32))
    assert token_files.decode(*block, len(ids)).tolist() == ids


def test_personal_data_needs_checks_and_context(spark):
    text = ("é mail me@host.example.com at 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112; "
            "call +1 (743) 555-3824; iban GB82 WEST 1234 5698 7654 32; ssn 123-45-6789;" + " " * 60 + "123-45-6780")
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    spans = {r.doc_id: [(e.kind, e.text) for e in r.entities] for r in found}
    assert spans == {1: [("email", "me@host.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824"),
                         ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")], 2: [], 3: []}
    assert all(text[e.start:e.end] == e.text for e in next(r for r in found if r.doc_id == 1).entities)


def test_mix_comes_near_the_targets(spark):
    draw = random.Random(5)
    made = [(i, "w " * draw.randint(0, 60), draw.choice(["a", "a", "a", "b", None])) for i in range(3000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    source, size = {i: s for i, _, s in made}, {i: len(t.split()) for i, t, _ in made}
    total, sizes = sum(size.values()), {s: sum(size[i] for i in size if source[i] == s) for s in ("a", "b", None)}
    assert all(r.size == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]] and r.taken <= 3 * r.size for r in found)
    for name, weight in (("a", 5), ("b", 2), (None, 1)):
        own = [r for r in found if source[r.doc_id] == name]
        assert own[0].target == pytest.approx(total * weight / 8)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=5)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    assert mixing.mixed(docs).count() == sum(r.copies for r in found)


def test_small_sources_are_held_at_three_times_their_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a is held at 30; the rest is shared 2 to 1, which is above 300 for c.
    assert found == pytest.approx({"a": 30, "b": 780, "c": 300})


def test_mix_of_odd_rows(docs, empty):
    assert mixing.mix_sources(docs).count() == len(with_id())
    assert mixing.mix_sources(empty).count() == 0


def test_leaked_items_are_found_whole(spark, docs, empty):
    items = [prose(100 + i, 20 + i) for i in range(20)]
    made = [(i, prose(i, 150) + "\n" + items[i].upper().replace(" ", ", ") + " " + prose(50 + i, 300)) for i in range(20)]
    made += [(100 + i, prose(500 + i, 400)) for i in range(20)] + [(200, None), (201, "")]
    benchmark = spark.createDataFrame([*enumerate(items), (30, None), (31, "the")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(made, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def leaks(spark, items: list[tuple], texts: list[str]) -> list[tuple[int, int]]:
    docs = spark.createDataFrame([(i, f"{prose(700 + i, 90)} {text} {prose(800 + i, 90)}") for i, text in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string, answer string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_exact_copies_of_items_with_short_parts_are_found(spark):
    items = [(i, prose(300 + i, 12), prose(320 + i, 1 + i % 2)) for i in range(6)] + [(i, prose(300 + i, i - 1), None) for i in range(6, 13)]
    assert leaks(spark, items, [f"{text} {answer or ''}" for _, text, answer in items]) == [(i, i) for i in range(13)]


def test_copies_with_any_one_word_changed_are_found(spark):
    words = prose(400, 24).split()
    texts = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(24)]
    items = [(0, " ".join(words), None)] + [(i, prose(400 + i, 30), None) for i in range(1, 9)]
    assert leaks(spark, items, texts) == [(i, 0) for i in range(24)]


def test_languages_of_texts_held_out(spark, docs, empty):
    small = data_dir("sf0.01")
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in language.corpus_languages(spark, small).collect() if r.held_out]
    assert np.mean([r.lang_pred == labels[r.doc_id] for r in found]) > 0.97
    tagger = language.train(["the cat and the dog", "der hund und die katze"] * 20, ["en", "de"] * 20)
    tagged = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(
        [(1, "the dog"), (2, "die katze"), (3, None), (4, "12 !"), (5, "")], "doc_id long, text string"), tagger).collect()}
    assert [tagged[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert language.identify_languages(docs, language.fit_languages(empty)).where("lang_pred <> 'und'").count() == 0


def test_quality_agrees_with_labels_it_never_saw(spark, docs, empty):
    small = data_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    found = [(r.kept, labels[r.doc_id]) for r in quality.corpus_quality(spark, small).collect() if r.doc_id in labels]
    assert np.mean([kept for kept, label in found if label == 1]) > 0.99
    assert np.mean([not kept for kept, label in found if label == 0]) > 0.9
    scored = quality.score_quality(docs)
    assert scored.count() == len(with_id()) + 1 and scored.where("quality not between 0 and 1").count() == 0
    assert quality.keep_good(docs).columns == docs.columns and quality.score_quality(empty).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><header>Site</header>
<nav><ul><li>Home<li>News</ul></nav><div class="ad">Buy {0}</div><article><h1>Title {0}</h1><p>One &amp; two{0}  <b>bo</b>ld<br>next
<p>Three<div class="comments"><p>First!</p></div></article><aside>More</aside><form>Mail <input></form><footer>&copy; {0}</footer></body></html>"""


def test_main_text_leaves_the_template_out(spark):
    made = [(i, f"https://a.example.com/{i}", PAGE.format(i)) for i in range(6)] + [(10, None, None), (11, "x", ""), (12, "https://b.example.com", "<p>plain < text")]
    found = {r.page_id: r for r in main_text.main_texts(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found[3].text == "Title 3\n\nOne & two3 bold next\n\nThree" and found[3].n_chars == len(found[3].text)
    assert (found[10].text, found[11].text, found[12].text) == ("", "", "plain < text")


def test_wrapper_finds_the_slot_without_named_elements():
    page = "<html><body><div>Menu of the site with many words in it</div><div><section><p>{}</p></section></div></body></html>"
    wrapper = main_text.learn_wrapper([page.format(prose(i, 30)) for i in range(3)])
    assert wrapper == "html/body/div/section"
    assert re.fullmatch(r"[a-z ]+", main_text.extract(page.format("the text"), wrapper)) and "Menu" not in main_text.extract(page.format("the text"), wrapper)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_title_and_lead_outside_the_inner_container_stay(tag):
    page = f"<html><body><nav>Menu</nav><{tag}><h1>Title {{0}}</h1><p>Lead {{0}}</p><div>Body {{1}}</div></{tag}></body></html>"
    wrapper = main_text.learn_wrapper([page.format(i, prose(i, 40)) for i in range(4)])
    assert wrapper == f"html/body/{tag}"
    assert main_text.extract(page.format(7, "text"), wrapper) == "Title 7\n\nLead 7\n\nBody text"


def test_each_template_of_a_host_has_its_own_wrapper(spark):
    menu = "<html><body><div><h4>Menu of the site</h4></div>"
    made = [(i, f"{menu}<div><section><p>{prose(i, 40)}</p></section></div></body></html>") for i in range(40)]
    made += [(100 + i, f"<html><body><div><p>Story {i}</p><p>{prose(i, 40)}</p><section><p>Box {i}</p></section></div></body></html>") for i in range(3)]
    pages = spark.createDataFrame([(i, "https://a.example.com/x", page) for i, page in made], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.main_texts(pages).collect()}
    assert all(found[i] == prose(i, 40) for i in range(40))
    assert all(found[100 + i] == f"Story {i}\n\n{prose(i, 40)}\n\nBox {i}" for i in range(3))


@pytest.mark.parametrize("name", ["content no-sidebar", "post has-comments", "entry with-ads"])
def test_names_of_other_parts_leave_the_article_in_place(name):
    page = '<html><body><div class="{}"><p>{}</p><div class="comments"><p>Reader</p></div></div></body></html>'
    wrapper = main_text.learn_wrapper([page.format(name, prose(i, 30)) for i in range(3)])
    assert main_text.extract(page.format(name, "the text"), wrapper) == "the text"


def test_deeply_nested_pages_have_a_wrapper():
    page = "<html><body>" + "<div>" * 3000 + "<p>{}</p>" + "</div>" * 3000 + "</body></html>"
    wrapper = main_text.learn_wrapper([page.format(prose(i, 30)) for i in range(2)])
    assert main_text.extract(page.format("the text"), wrapper) == "the text"
