"""Corpus operators against plain versions of themselves, on small rows made for the tests."""

import base64
import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from agrostream.llm import (
    bpe, components, decontaminate, line_dedup, main_text, repeated_passages, sanitise, simhash, top_products, toxicity, warc)
from agrostream.llm.tables import materialise

SCHEMA = "doc_id long, text string, h string"
#: Made-up texts: common words, so that lines and passages repeat, and odd cases.
WORDS = "the farm sends a reading of soil and air every hour to us".split()


def made_up(n=120, seed=3):
    rng = random.Random(seed)
    passages = [" ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(20)) for _ in range(6)]
    rows = [(i, "\n".join(rng.choice([rng.choice(passages), " ".join(rng.choices(WORDS, k=rng.randrange(1, 30)))])
                          for _ in range(rng.randrange(1, 6))), "x") for i in range(n)]
    return rows + [(n, None, None), (n + 1, "", "y"), (n + 2, rows[0][1], "z"), (n + 3, "wörd " * 3000, "z"), (n + 4, " \t\r\n\n ", "z")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).cache()


def test_shared_lines(docs):
    rows = docs.collect()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            holders[key(line)].add(r.doc_id)
    goes = lambda line, i: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != i
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert len(got) == len(rows)
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if not goes(x, r.doc_id)]
        assert (got[r.doc_id].text or "", got[r.doc_id].n_lines, got[r.doc_id].n_dropped, got[r.doc_id].h) == (
            "\n".join(kept), len(lines), len(lines) - len(kept), r.h)


def test_repeated_passages(docs):
    rows, first = docs.orderBy("doc_id").collect(), {}
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    for r in rows:
        words = split(r.text)
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), r.doc_id)
    got = {r.doc_id: (r.n_words, r.kept) for r in repeated_passages.drop_repeats(docs).collect()}
    for r in rows:
        words = split(r.text)
        covered = {i + j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < r.doc_id for j in range(13)}
        assert got[r.doc_id] == (len(words), " ".join(w for i, w in enumerate(words) if i not in covered))


@pytest.mark.parametrize("largest_bucket", [2, 128])
def test_links_join_what_is_close(spark, largest_bucket):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0}
    for p in list(prints)[:25]:
        prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(8)}
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "node long, fingerprint long")
    got = {r.node: r.component for r in components.components(simhash.links(table, largest_bucket=largest_bucket)).collect()}
    label = list(range(len(prints)))
    for _ in prints:
        new = [min(label[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(prints))]
        if new == label:
            break
        label = new
    assert [got.get(i, i) for i in range(len(prints))] == label


def test_near_duplicates_of_odd_texts(docs):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got[122] == got[0] and got[120] == got[121] == got[124] == 120


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_one_pass(spark, vocabulary):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(vocabulary)
    rng = random.Random(1)
    texts = ["".join(rng.choices(letters, k=k)) for k in (1, 40, 400) for letters in (
        "abcdefgh'.!?12", ["the", "ing", "'", "s", "re", " ", "!!"], "aeéüß漢か́가 　İ-😀", ["<|endoftext|>", "x", " ", "'s"]) for _ in range(8)]
    table = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id long, text string")
    found = bpe.decode_ids(bpe.encode_texts(table, vocabulary, longest=30), vocabulary)
    got = {r.doc_id: (np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in found.collect()}
    assert got.pop(-1) == got.pop(-2) == ([], "")
    for i, text in enumerate(texts):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert got[i] == (ids, whole.decode(ids, skip_special_tokens=False))


def test_items_found_with_edits(spark):
    rng = random.Random(2)
    item = " ".join("".join(rng.choices("abcdefg", k=6)) for _ in range(20))
    edited = item[:30] + "X" + item[31:90] + item[91:]
    texts = [f"before {item} after", f"a\n{edited.upper()}\tb", item[:70], None, "", "x" * 50_000 + item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance) for r in decontaminate.find_items(docs, items).collect()}
    assert got == {(0, 7, 0), (1, 7, 2), (5, 7, 0)}
    assert {r.doc_id for r in decontaminate.drop_holders(docs, items).collect()} == {2, 3, 4}
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Q: How  old is\nsoil? A", "how old is soil?", "show old is soil?", "how old is soil", "how bold is soil?", "show old is soil? how old is soil?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "How old is soil?"), (2, "old is"), (3, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance, r.end) for r in decontaminate.find_items(docs, items).collect()}
    assert got == {(0, 1, 0, 19), (1, 1, 0, 16), (5, 1, 0, 34), (0, 2, 0, 13), (1, 2, 0, 10), (2, 2, 0, 11), (3, 2, 0, 10), (5, 2, 0, 11)}
    assert {r.doc_id for r in decontaminate.drop_holders(docs, items.where("item_id = 1")).collect()} == {2, 3, 4}


def least_distance(item, text):
    """Edits between ``item`` and the part of ``text`` most like it, by a full table."""
    row = [0] * (len(text) + 1)  # a match may begin anywhere
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(4)
    for _ in range(300):
        item, text = ("".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(2))
        assert decontaminate.best_match(decontaminate.letter_masks(item), len(item), text)[0] == least_distance(item, text)


def test_found_items_are_those_of_a_full_search():
    rng = random.Random(14)
    items = [(i, decontaminate.normalise("".join(rng.choices("abc ", k=n))) or "a") for i, n in enumerate([3, 8, 19, 22, 24, 28, 39, 45, 50, 64, 90])]
    finder, hits = decontaminate.Finder(items, 0.05), 0
    for _ in range(150):
        text = list("".join(rng.choices("abc ", k=20)) + " " + rng.choice(items)[1] + " " + "".join(rng.choices("abc ", k=20)))
        for _ in range(rng.randrange(5)):
            text[rng.randrange(len(text))] = rng.choice(["", "a", "bc", " "])
        text = decontaminate.normalise("".join(text))
        expected = {(i, least_distance(item, text)) for i, item in items if len(item) >= 20 and least_distance(item, text) <= len(item) // 20}
        expected |= {(i, 0) for i, item in items if len(item) < 20 and f" {item} " in f" {text} "}
        assert {(i, distance) for i, distance, _ in finder.search(text)} == expected
        hits += len(expected)
    assert hits > 100


def test_main_text():
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div>"
            "<article><h1>Soil &amp; air</h1><p>One <b>bold</b>\n word.<p>Two.</article><div id='comments'><p>Nice!</p></div><footer>&copy;</footer>")
    assert main_text.main_text(page) == "Soil & air One bold word. Two."
    plain = "<body><div class='menu'>a</div>" + "".join(f"<div>{'word ' * 30}{i}</div>" for i in range(3)) + "<form>x</form>"
    assert main_text.main_text(plain) == " ".join(f"{'word ' * 30}{i}" for i in range(3))
    assert main_text.main_text("") == main_text.main_text("<script>x</script>") == ""


@pytest.mark.parametrize("name", ["has-sidebar", "content-with-sidebar", "right-sidebar", "layout sidebar-left"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_names_around_the_article_do_not_rule_it_out(name, element):
    article = "Soil " + "and air " * 30 + "are fine."
    page = (f"<body><p>Some farm</p><div class='{name}'><div class='page-header wide'><{element}><h1>News</h1><p>{article}</p></{element}></div>"
            "<div class='sidebar'><p>Other news</p></div><div id='comments'><div class='comment'><article>Nice!</article></div></div></div>")
    text = main_text.main_text(page)
    assert f"News {article}" in text and "Other" not in text and "Nice" not in text


def test_comments_longer_than_the_article_are_left_out():
    comments = "".join(f"<li class='comment'><article><p>{'so nice ' * 9}</p></article></li>" for _ in range(9))
    page = f"<body><article><h1>Soil</h1><p>{'air ' * 30}</p></article><div id='comments'><h2>Nine</h2><ol>{comments}</ol></div>"
    assert main_text.main_text(page) == f"Soil {'air ' * 30}".strip()


@pytest.mark.parametrize("start", ["<body>", "", "<body class='has-sidebar'>"])
def test_the_end_tag_of_the_head_may_be_left_out(start):
    page = f"<html><head><meta charset='utf-8'><title>t</title><style>p{{}}</style>\n{start}<p>{'soil ' * 30}</p></html>"
    assert main_text.main_text(page) == ("soil " * 30).strip()
    assert main_text.main_text(f"<head><title>t</title>{start}Soil and air") == "Soil and air"


def test_archives_come_back_whole(spark, tmp_path):
    rng = random.Random(6)
    pages = [(i, f"http://farm.example/{i}", rng.choice(["<p>same</p>", "x" * i, rng.randbytes(3000).hex()])) for i in range(60)]
    pages += [(60, None, None), (61, "a\r\nb", ""), (62, "u", "\x1f\x8b\x08" * 50)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = materialise(warc.write_archives(table, str(tmp_path), file_bytes=20_000), "manifest")
    rows = warc.read_archives(spark, manifest, str(tmp_path), range_bytes=700).collect()
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    got = {int(r.record_id.removeprefix("urn:page:")): r for r in rows}
    assert len(got) == len(rows) == len(pages)
    for i, _, html in pages:
        body = (html or "").encode()
        own = first[html or ""] == i
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (got[i].payload_bytes, got[i].record_type) == (len(body), "response" if own else "revisit")
        assert got[i].payload == body if own else got[i].refers_to == f"urn:page:{first[html or '']}"


def test_top_products_are_exact(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.integers(-50, 50, (150, 8)) * rng.integers(1, 6, (150, 1))).tolist()
    vectors[5] = vectors[9]
    rows = [*enumerate([list(map(float, v)) for v in vectors]), (900, None), (901, [float("nan")] * 8), (902, [1.0] * 7 + [None]), (903, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_products.top_products(table, table.where("vec_id % 10 = 0"), bucket_rows=20, block_rows=4).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r.query_id].append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 150, 10))
    for q, best in got.items():
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)
        assert best == [(i, -s) for s, i in scores[:5]]


def test_private_spans_and_disclosing_words(spark):
    # All names and numbers are made up for this test.
    secret = "mail ann@farm.example.com now"
    texts = [f"{secret} zebrafish {w} with the soil" for w in ("one", "two", "three", "four")] + ["the soil with air"] * 30
    texts += ["card 4111 1111 1111 1111, not 4111 1111 1111 1112; ip 10.0.0.255 or 10.0.0.256", "+1 (555) 010-9999 x", None, "", "9" * 20_000, "a" * 20_000 + "@b.c"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in sanitise.private_spans(table).collect()}
    assert len(got) == len(texts)
    for i in range(4):
        assert ("email", "ann@farm.example.com") in got[i] and ("term", "zebrafish") in got[i] and ("term", "soil") not in got[i]
    assert got[34] == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert got[35] == [("phone", "+1 (555) 010-9999")]
    assert got[4] == got[36] == got[37] == got[38] == [] and len(got[39]) == 1


def test_a_value_of_a_single_text_is_disclosed(spark):
    # The address and the odd words are made up for this test.
    texts = ["soil report by bob@farm.example.com about Quokkas, with air"] + [f"soil report {i} with air about" for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in sanitise.private_spans(table).collect()}
    assert got.pop(0) == [("email", "bob@farm.example.com"), ("term", "Quokkas")]
    assert not any(got.values())


def test_copies_do_not_hide_disclosing_words(spark):
    # The address and the odd word are made up for this test.
    texts = [f"eve@farm.example.com likes axolotl {i}" for i in range(3)] + [f"soil {i} likes air" for i in range(300)]
    table = spark.createDataFrame(list(enumerate(texts + texts[:1] * 200)), "doc_id long, text string")
    got = {r.doc_id: [s.value for s in r.spans] for r in sanitise.private_spans(table).collect()}
    assert all(got[i] == ["eve@farm.example.com", "axolotl"] for i in (0, 1, 2, *range(303, 503)))


def test_texts_lose_personal_data_and_disclosing_words(spark):
    # All addresses and numbers are made up for this test.
    long = "\U0001f33e soil " * 1000
    texts = ["ask bob@10.0.0.1 or +3782 822463 10005 about Quokkas, now", f"{long}amy@farm.example.com {long}10.0.0.7", None, ""]
    texts += [f"soil {i} ask about now" for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in sanitise.sanitise_texts(table).collect()}
    assert got.pop(0) == "ask [email] or [phone] about , now"
    assert got.pop(1) == f"{long}[email] {long}[ip]"
    assert got == dict(list(enumerate(texts))[2:])


def test_toxic_texts_are_told_apart(spark):
    # Nonsense words stand for insults.
    rng = random.Random(8)
    def text(toxic):
        words = rng.choices([f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], k=rng.randrange(20, 200))
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grubblefink", "snorkwaffle"]) + rng.choice(["", "s", "!"]))
        return " ".join(words)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 600"))
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0)], table.schema)
    got = {r.doc_id: r.score for r in toxicity.score_texts(table.where("doc_id >= 600").union(odd), model).collect()}
    assert got[1000] == got[1001] == 0
    assert sum((got[i] >= 0.5) == toxic for i, _, toxic in rows[600:]) >= 0.97 * 300


def test_every_significant_passage_is_returned(spark):
    model = toxicity.Model({"grubblefink$": 6.0, "meh$": 1.0}, accepted=0.01)
    calm = ["calm"] * 100
    insult = ["grubblefink", "you", "grubblefink!"]
    texts = [" ".join(calm + insult + calm + ["meh"] + calm + insult), " ".join(calm + ["meh"]), None, " ".join((calm + insult) * 80)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.score >= 0.5, [tuple(p) for p in r.passages]) for r in toxicity.score_texts(table, model).collect()}
    assert got[0] == (True, [(100, 102, 11.5), (304, 306, 11.5)])
    assert got[1] == got[2] == (False, [])
    assert got[3] == (True, [(103 * i + 100, 103 * i + 102, 11.5) for i in range(80)])


def test_segments_equal_repeated_search_for_the_best():
    rng = random.Random(15)

    def best_first(values, start):
        """The strongest part of ``values``, then those before and after it in the same way."""
        parts = [(sum(values[a:b]), a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
        total, a, b = max(parts, default=(0, 0, 0))
        if total <= 0:
            return []
        return best_first(values[:a], start) + [(start + a, start + b - 1)] + best_first(values[b:], start + b)

    for _ in range(200):
        values = [rng.choice([0, 0, rng.uniform(0.1, 2)]) for _ in range(rng.randrange(1, 16))]
        at = [i for i, v in enumerate(values) if v]
        found = toxicity.maximal_segments(at, [values[i] for i in at])
        assert [(a, b) for a, b, _ in found] == best_first([v or toxicity.BACKGROUND for v in values], 0)


def test_segments_are_maximal():
    assert toxicity.maximal_segments([0, 1, 10], [2.0, 3.0, 1.0]) == [(0, 1, 5.0), (10, 10, 1.0)]
    assert toxicity.maximal_segments([0, 2], [2.0, 3.0]) == [(0, 2, 4.5)]


def test_empty_tables(spark, docs, vocabulary, tmp_path):
    none = docs.limit(0)
    for found in (line_dedup.drop_shared_lines(none), repeated_passages.drop_repeats(none), simhash.near_duplicates(none),
                  bpe.encode_texts(none, vocabulary), sanitise.private_spans(none), main_text.extract_main_text(none, "text", "main"),
                  toxicity.score_texts(none, toxicity.fit(none.selectExpr("text", "1 AS toxic")))):
        assert found.count() == 0
    manifest = materialise(warc.write_archives(none, str(tmp_path), "doc_id", "h", "text"), "manifest")
    assert warc.read_archives(spark, manifest, str(tmp_path)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_products.top_products(vectors, vectors).count() == 0
