"""Edit joins of lines, links of vectors, main texts of pages, components and the whole pipeline."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from ridelens.llm import line_dedup, line_segments, page_text, vector_dedup
from ridelens.llm.components import components


def edits(a: str | list[str], b: str | list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("allowed", [1, 2, 3])
def test_edit_links_equal_brute_force(spark, allowed):
    random.seed(2)
    texts = {"".join(random.choices("abé", k=random.randrange(9, 14))) for _ in range(120)}
    texts |= {t[:4] + "🙂" + t[5:] for t in list(texts)[:40]}
    every = line_dedup.lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    line = {r.key: r.line for r in every.collect()}
    found = {frozenset((line[r.a], line[r.b])) for r in line_dedup.edit_links(every, allowed, 9).collect()}
    assert found == {frozenset((a, b)) for a in texts for b in texts if a < b and edits(a, b) <= allowed}


def test_lines_with_few_changed_words_are_linked(spark):
    rng = random.Random(5)
    # Made-up words, of which no two are within two edits.
    words = [letter * 6 for letter in "abcdefghijklmnopqrstuvwxyz"]
    texts = [rng.choices(words, k=n) for n in (9, 10, 11, 19, 20, 21, 29, 30, 33, 43, 44, 60, 98, 99, 110, 131) for _ in range(2)]
    for text in list(texts):
        for changes in {1, len(text) // 10, len(text) // 10 + 1}:
            for kinds in ("replace", "insert", "delete", "replace insert delete"):
                changed = list(text)
                for _ in range(changes):
                    kind, place = rng.choice(kinds.split()), rng.randrange(len(changed))
                    changed[place : place + (kind != "insert")] = [] if kind == "delete" else [rng.choice(words)]
                texts.append(changed)
    texts = [t.split(" ") for t in dict.fromkeys(map(" ".join, texts))]
    every = line_dedup.lines(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    line = {r.key: r.line for r in every.collect()}
    found = {frozenset((line[r.a], line[r.b])) for r in line_dedup.edit_links(every, 2, 30).collect()}
    pairs = [(a, b) for i, a in enumerate(texts) for b in texts[:i] if abs(len(a) - len(b)) <= min(len(a), len(b)) // 10]
    assert found == {frozenset((" ".join(a), " ".join(b))) for a, b in pairs if edits(a, b) <= min(len(a), len(b)) // 10}


def test_classes_of_many_near_copies_equal_brute_force(spark):
    rng = random.Random(9)
    base = [letter * 6 for letter in "abcdefghijklmnopqrstuvwxyz"]
    texts = []
    for _ in range(150):  # copies with up to six of 26 words changed, so not all are near each other
        changed = list(base)
        for place in rng.sample(range(26), rng.choice([1, 1, 2, 3, 6])):
            changed[place] = rng.choice(base)[:5] + str(rng.randrange(9))
        texts.append(changed)
    texts += [rng.choices(base, k=26) for _ in range(30)]
    every = line_dedup.lines(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    pairs = [(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts[:i]) if edits(a, b) <= 2]
    label = list(range(len(texts)))
    for _ in texts:
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    found = line_dedup.line_classes(every.select("doc_id", F.col("line").alias("text"))).collect()
    assert {r.doc_id: r.first_doc_id for r in found} == dict(enumerate(label))
    assert len(set(label)) > 20


def test_connections_make_the_classes_of_all_links(spark):
    rng = random.Random(3)
    # Made-up words; a third of the lines are near copies of earlier ones, some by characters only.
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(60)] + ["日本", "語"]
    texts = [" ".join(rng.choices(words, k=rng.choice([4, 9, 12, 25, 31, 40, 70, 130]))) for _ in range(150)]
    for _ in range(250):
        text = rng.choice(texts)
        if rng.random() < 0.5:
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(text))
                text = text[:at] + rng.choice(["", " ", "x", "語"]) + text[at + rng.randrange(2) :]
        else:
            changed = text.split(" ")
            for _ in range(rng.randrange(1, len(changed) // 8 + 2)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            text = " ".join(changed)
        texts.append(text)
    every = line_dedup.lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    found, expected = ({tuple(r) for r in components(links).collect()} for links in (line_segments.connections(every, 2, 30, 10), line_dedup.edit_links(every, 2, 30)))
    assert found == expected and len(found) > 200


def test_many_long_lines_are_compared_in_little_memory():
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["one", "word", "after", "another"], k=400)) for _ in range(3000)]
    changed = [t + " more" if i % 3 else t[::-1] for i, t in enumerate(texts)]
    tracemalloc.start()
    found = line_segments.near(texts, changed, 2, 10)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [i % 3 > 0 for i in range(3000)] and most < 150e6
    assert line_segments.near([], [], 2, 10).tolist() == []


def test_a_changed_word_without_spaces_is_linked(spark):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 60)))
    docs = spark.createDataFrame([(1, text), (2, text[:20] + "日本語" + text[23:]), (3, text[:40] + "日本語日本語日本" + text[48:])], "doc_id bigint, text string")
    assert [r.kept for r in line_dedup.line_classes(docs).orderBy("doc_id").collect()] == [True, False, True]


def test_many_repeated_lines_leave_the_others_in_order(spark):
    text = "\n".join(["same", "", "a", "same", "same", "b", "", "same", "c", "same"])
    docs = spark.createDataFrame([(1, text), (2, "same\nsame"), (3, "d\nsame\n")], "doc_id bigint, text string")
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {1: "same\n\na\nb\n\nc", 2: "", 3: "d\n"}


def test_repeated_lines_go_and_documents_stay(spark):
    long = "A line that is long enough to be compared by edits, page 1"
    rows = [(3, f"{long}\n\nown"), (5, f" {long} \nsame\nother"), (7, long.replace("1", "2") + "\nsame"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "length(text) AS n_chars", "'x' AS line")
    left = {r.doc_id: (r.text, r.n_chars) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {3: (f"{long}\n\nown", len(long) + 5), 5: ("same\nother", 10), 7: ("", 0), 8: (None, None), 9: ("", 0)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((150, 16))
    vectors = np.concatenate([base, base[:60] + 0.03 * rng.standard_normal((60, 16)), base[:20]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = list(enumerate([*vectors.tolist(), *odd]))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    for largest in (4096, 8):  # 8: large buckets are cut into blocks
        found = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), largest_bucket=largest).collect()}
        assert len(found) == len(rows)
        links = np.array([found[i].n_links for i in range(len(unit))])
        assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.9 * near.sum()
        assert all(found[i].n_links == 0 and found[i].kept for i in range(len(unit), len(rows)))
        assert [found[210 + i].component_id for i in range(20)] == [found[i].component_id for i in range(20)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(50, 45), (50, 50)], "a bigint, b bigint")
    assert {r.node: r.component for r in components(edges).collect()} == {**{i: 10 for i in range(10, 41)}, 45: 45, 50: 45}


def test_main_text_of_an_unseen_page():
    page = """<html><head><title>no</title><script>"</p>"</script></head><body><nav><a>menu</a></nav><div class="cookie-consent">Notice</div>
    <article><h1>Title &amp; more</h1><p>First <b>bold</b><br>line<p>Second   one</p><form><label>Mail</label></form></article>
    <section class="comments"><p>A reader's words that are long enough to look like text of an article.</p></section><footer>&copy; us</footer>"""
    model = page_text.default_model()
    assert page_text.main_text(page, model) == "Title & more\nFirst bold line\nSecond one"
    assert [page_text.main_text(x, model) for x in ("", "<div", "<p></p>")] == ["", "", ""]


LONG = "A sentence of an article that goes on long enough to be read as text, and then ends."
CONTENT = {
    "a linked paragraph": (f"<article><p>{LONG}</p><p><a>{LONG}</a></p></article>", [LONG, LONG]),
    "a short link": (f"<article><h1>Title</h1><p>{LONG}</p><p><a>More here</a></p></article>", ["Title", LONG, "More here"]),
    "three short items": (f"<article><h1>Cake</h1><p>{LONG}</p><ul><li>Flour</li><li>Two eggs</li><li>Milk</li></ul></article>", ["Cake", LONG, "Flour", "Two eggs", "Milk"]),
    "ten long items": (f"<article><h1>Cake</h1><p>{LONG}</p><ol>{10 * f'<li>{LONG}</li>'}</ol></article>", ["Cake", LONG, *[LONG] * 10]),
    "forty short items": (f"<main><p>{LONG}</p><ul>{40 * '<li>One step</li>'}</ul></main>", [LONG, *["One step"] * 40]),
    "plain boxes": (f"<div class='x1'><div class='q'>Title</div><div class='q7'>{LONG}</div><div class='q7'>{LONG}</div></div>", ["Title", LONG, LONG]),
    "an advert": (f"<article><p>{LONG}</p><div class='adbox'>{LONG} Buy.</div><p>{LONG}</p></article>", [LONG, LONG]),
}


@pytest.mark.parametrize("case", CONTENT)
@pytest.mark.parametrize("around", ["{}", "<nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>{}<footer>&copy; us</footer>"])
def test_content_of_any_shape_is_kept(case, around):
    page, expected = CONTENT[case]
    assert page_text.main_text(f"<html><body>{around.format(page)}</body></html>", page_text.default_model()).split("\n") == expected


@pytest.mark.parametrize("start", ["<body>", "", "<body class='x'><div>", "Words before. "])
def test_a_head_without_an_end_tag_ends_where_the_page_starts(start):
    page = f"<html><head><meta charset='utf-8'><title>no</title><style>p {{}}</style>\n{start}<article><h1>Title</h1><p>First words of the article, which are long enough to be text.</p></article>"
    found = page_text.main_text(page, page_text.default_model())
    assert found.endswith("Title\nFirst words of the article, which are long enough to be text.") and "no" not in found.split()
