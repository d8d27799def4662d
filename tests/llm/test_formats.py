"""Round trips of archives and chats, page text, and benchmark items in documents."""

import base64
import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import SCHEMA, edited, prose
from tumorbank.llm import chat, decontamination, html_text, warc


def test_archives_return_every_page(spark, tmp_path):
    rng = random.Random(4)
    long_page = "é\r\n\r\nWARC/1.1\r\n" + prose(rng, 20000, "yy")
    pages = [(1, "http://a.example/ü x", "one"), (2, None, "one"), (3, "u", None), (4, "u", ""), (5, "u", long_page), (6, "u", "\r\n\r\n\r\n"), (7, "v", long_page)]
    path = str(tmp_path / "archive")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    found = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        record = found[f"<urn:page:{page_id}>"]
        same = max(i for i, _, h in pages if (h or "") == (html or ""))
        assert record.payload_bytes == len(data)
        assert record.payload_digest == record.stated_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if same == page_id:
            assert record.record_type == "response" and bytes(record.payload) == data
        else:
            assert record.record_type == "revisit" and record.refers_to == f"<urn:page:{same}>"
    assert warc.read_records(spark, path).where("record_type = 'continuation'").count() > 1


def test_a_missing_segment_is_an_error(spark, tmp_path):
    records = [r for r in warc.page_records(1, "u", b"x" * 100_000, "D", 1)]
    lines = spark.createDataFrame([(r,) for r in (*records[:1], *records[2:])], "value string").coalesce(1)
    lines.write.option("lineSep", warc.SEPARATOR).option("compression", "gzip").text(str(tmp_path / "broken"))
    with pytest.raises(Exception, match="segments"):
        warc.read_warc(spark, str(tmp_path / "broken")).collect()


def test_turns_with_marks_inside_come_back():
    # Chat turns made up from pieces of the template's own marks.
    rng = random.Random(2)
    bits = ["<s>", "</s>", "\\", "<", "[INST]", " ", "x", "[/INST]", "<<SYS>>", "\n", "[ROLE]", "[/ROLE]", "/", "]"]
    for _ in range(2000):
        turns = [(rng.choice(["user", "assistant", "system", "", "".join(rng.choices(bits, k=3))]), "".join(rng.choices(bits, k=rng.randint(0, 9)))) for _ in range(rng.randint(0, 4))]
        text, spans = chat.format_turns(turns)
        assert chat.parse_turns(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_best_branches_of_a_reply_tree(spark):
    # A made-up conversation with two branches, an orphan, and two messages that answer each other.
    messages = [(1, 1, None, "user", "a", 0.0), (1, 2, 1, "assistant", "b", 1.0), (1, 3, 1, "assistant", "c", 2.0), (1, 4, 3, "user", "d", -3.0), (1, 5, 2, "user", None, 0.0),
                (3, 9, 77, "user", "z", None), (4, 1, 2, "user", "x", 0.0), (4, 2, 1, "user", "y", 0.0), (None, 1, None, "user", "q", 1.0)]
    frame = spark.createDataFrame(messages, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    found = {(r.conv_id, r.branch): [t for _, t in chat.parse_turns(r.formatted)] for r in chat.format_conversations(frame, best=2).collect()}
    assert found == {(1, 1): ["a", "b", ""], (1, 2): ["a", "c", "d"], (3, 1): ["z"]}


def test_long_and_unordered_conversations(spark):
    # Made-up turns.
    turns = [(1, i, "user" if i % 2 else "assistant", f"t{i}") for i in range(300)] + [(2, None, "user", "last"), (2, 5, None, None), (2, 5, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(6)
    found = {r.conv_id: r for r in chat.formatted_digests(frame).collect()}
    loss = "".join(f"t{i}" for i in range(0, 300, 2))
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (300, len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\n\n\nuser\nlast\n").hexdigest()


PAGES = [
    ("<body><nav>Menu</nav><div class=ad>Buy now</div><article><h1>T &amp; U</h1><p>a<b>b</b> c<br>d<form>mail</form><p>end</article><footer>c</footer>", "T & U ab c d end"),
    ("<div id=menu>Home <a>Shop</a></div><div class=text><p>One  two</p><p>three</p></div><div class='reader-comments'><p>so much of it here</p></div>", "One two three"),
    ("<script>var a='<p>no</p>'</script><style>p{}</style>text", "text"), ("<!-- x --><p>a &lt; b", "a < b"), (None, ""), ("", ""), ("<", "<"), ("<p", "<p"),
    ("<main>" + "<p>w</p>" * 5000 + "</main>", " ".join(["w"] * 5000))]


@pytest.mark.parametrize("page,text", PAGES)
def test_main_text(page, text):
    assert html_text.main_text(page, {}) == text


WRAPPED = [
    ("<body class='has-sidebar'><div id=menu>Home</div><p>One two three</p></body>", "One two three"),
    ("<body class='has-sidebar'><nav>Home</nav><article class='post comments-open'><p>One two</p><div class=ad>Buy</div></article></body>", "One two"),
    ("<div class='page with-menu'><nav>Home</nav><article>One two</article><div id=comments><article class=comment>so much of it here</article></div></div>", "One two"),
    ("<main><div class='no-sidebar'><article class='post comments-open'>One two three four</article></div><div id=comments>so much</div></main>", "One two three four"),
    ("<main><article class=post>One two</article><div id=comments>so much of it here</div></main>", "One two"),
    ("<main><article class=comments-open>One</article><article class=comments-open>two</article></main>", "One two"),
    ("<div class='wrap'><div id=menu>Home</div><p>One two three</p></div>", "One two three"),
    ("<form id=page><div id=menu>Home</div><p>One two three</p></form>", "One two three")]


@pytest.mark.parametrize("page,text", WRAPPED)
def test_names_of_wrappers_hide_no_article(page, text):
    assert html_text.main_text(page, {"div.wrap": -1.0}) == text


LISTS = [
    ("<p>One two</p><ul><li>three four</li><li>five <a>six</a></li></ul>", "One two three four five six"),
    ("<ol><li>One two</li><li>three</li></ol>", "One two three"),
    ("<ul><li><a>Home</a><li><a>Shop</a></ul><p>One two</p><div>three four <a>five</a></div><ul><li><a>Terms</a></ul>", "One two three four five"),
    ("<div><a>Home</a> <a>Shop</a><p>One two</p></div>", "One two")]


@pytest.mark.parametrize("page,text", LISTS)
def test_lists_of_prose_belong_to_the_article(page, text):
    # Scores as learnt from pages whose only lists are menus.
    assert html_text.main_text(page, {"ul": -3.0, "ol": -3.0, "li": -3.0, "a": -3.0}) == text


WHOLE = [
    ("<article><p>One</p><div class='related-work'>two</div><p class='search-results'>three</p><div class=notice-board-history>four</div></article>", "One two three four"),
    ("<article>One two</article><div>so much more text between them than in both</div><article>three</article>", "One two three"),
    ("<article>Press <button>Save</button> to keep it<div class='wide ad'>Buy</div></article>", "Press Save to keep it"),
    ("<main><article>One two</article><div class=related-posts>three</div></main>", "One two"),
    ("<article>" + "<i></i>" * 500 + "One" + "<i></i>" * 500 + "</article>", "One"),
    ("<article><table><tr><td>One<td>two<tr><th>three</table>four</article>", "One two three four")]


@pytest.mark.parametrize("page,text", WHOLE)
def test_marked_articles_are_kept_whole(page, text):
    assert html_text.main_text(page, {"div.notice-board-history": -2.0}) == text


def test_best_stretch_equals_a_search_over_all():
    rng = random.Random(3)
    for _ in range(500):
        values = [rng.choice([-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 3.0]) for _ in range(rng.randint(0, 12))]
        spans = [(sum(values[i:j]), -i, -j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
        best = max((s for s, _, _ in spans), default=0.0)
        start, stop = html_text.best_stretch(values)
        assert sum(values[start:stop]) == max(best, 0.0) and (start < stop) == (best > 0)


def test_learnt_scores_count_by_size():
    # Prose of 3 words, then 4 words in an element that is more or less typical of menus, then prose of 2 words.
    page = "<p>a b c</p><menuitem>d e f g</menuitem><p>h i</p>"
    found = [html_text.main_text(page, {"menuitem": score}) for score in (0.5, -0.5, -3.0)]
    assert found[:2] == ["a b c d e f g h i"] * 2
    elements, runs = html_text.read_page(page)
    worth = [html_text.element_scores(elements, runs, {"menuitem": score})[runs[1].element] for score in (0.5, -0.5, -3.0)]
    assert worth == [1.0, 0.5, html_text.LINK_SCORE]


@pytest.mark.parametrize("unit", ["<tr><td>a b", "<dt>a<dd>b c", "a <b ", '<b "', "<b>x", "<b>x</i>", "<script "])
def test_unclosed_tags_take_linear_time(unit):
    def seconds(times: int) -> float:
        start = time.process_time()
        html_text.main_text("<table><dl>" + unit * times, {})
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 30 * max(seconds(10_000), 0.02)


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(i, None, page) for i, (page, _) in enumerate(PAGES)] + [(0, "again", "x")], "page_id long, url string, html string")
    found = html_text.extract_text(pages, html_text.fit_elements(pages)).collect()
    assert len(found) == len(PAGES) + 1 and all(r.n_chars == len(r.text) for r in found)


def distance(item, text):
    """Fewest edits between ``item`` and any stretch of ``text``, by the full table."""
    before = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
        before = row
    return min(before)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(1)
    for _ in range(1500):
        item, text = ([rng.randint(1, 3) for _ in range(rng.randint(low, 14))] for low in (1, 1))
        limit = rng.randint(0, 6)
        found, expected = decontamination.edit_distance(np.array(item), np.array(text), limit), distance(item, text)
        assert (found is None) == (expected > limit) and (found is None or found[0] == expected)


def test_items_are_found_with_a_few_edits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 2000)
    rng = random.Random(3)
    items = [(i, prose(rng, 40)) for i in range(12)] + [(50, None), (51, ""), (52, "too short"), (53, None)]
    rows = []
    for i in range(120):
        item = items[i % 12][1]
        inside = [item, item.upper().replace(" ", "  "), edited(rng, item, 0.02), ""][i % 4]
        rows.append((i, f"{prose(rng, 60)} {inside} {prose(rng, 30)}", "xx", "s"))
    rows += [(500, None, None, None), (501, "", None, None)]
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_test_items(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()}
    letters = lambda text: "".join(c for c in (text or "").lower() if c.isalnum())
    for doc, text, *_ in rows[:120]:
        item = letters(items[doc % 12][1])
        expected = distance(item, letters(text))
        assert found.pop((doc, doc % 12), None) == (expected if expected <= len(item) // 12 - 1 else None)
    assert not found


def test_items_are_found_among_texts_with_null_characters():
    # Deliberately corrupted texts, made up for the test.
    rng = random.Random(12)
    item = prose(rng, 30)
    held = f"{prose(rng, 20)} {item} {prose(rng, 20)}"
    texts = ["\0a\0" + prose(rng, 30), held, prose(rng, 30), None, "\0".join(held), "\0", held]
    for wanted in (item, "\0".join(item)):
        found = decontamination.TestItems([(7, wanted)]).find(pa.array(texts))
        assert list(found) == [(1, 7, 0), (4, 7, 0), (6, 7, 0)]
