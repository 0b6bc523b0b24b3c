"""Archives and nearest neighbours, against plain versions on small rows that the tests build."""

import base64
import hashlib
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
import zstandard

from surveylake.llm.chat_format import conversation_digests, expand_examples, format_conversations
from surveylake.llm.main_text import main_text_column, main_texts, parse, train_extractor, training_pages
from surveylake.llm.neighbours import nearest_neighbours
from surveylake.llm.web_archive import archive_pages, read_archive, read_frame, read_frames, record_at


def test_archive_round_trip(spark):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x\r\n\r\ny" * 400_000, "", "<p>é</p>"]
    rows = [(i + 10, f"http://a.example/{i}\n", text, "kept out") for i, text in enumerate(html)]
    rows += [rows[0], (None, None, "once", None), (None, None, "<p>é</p>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    bundles = archive_pages(pages, datetime(2024, 5, 31, 23, 30, tzinfo=timezone(timedelta(hours=-1))))
    got = sorted((str(r.page_id), *r[1:]) for r in read_archive(bundles).collect())
    first = {}
    for key, _, text, _ in rows:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    expected = []
    for key, _, text, _ in rows:
        data = (text or "").encode()
        to = first.get(text or "")
        to = None if to == key else to
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((str(key), len(data), digest, "response" if to is None else "revisit", to))
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    for row in bundles.collect():
        plain = b"".join(read_frame(row.bundle, frame) for frame in read_frames(row.bundle))
        assert zstandard.ZstdDecompressor().stream_reader(bytes(row.bundle), read_across_frames=True).read() == plain
        for place in row.records:
            headers, _ = record_at(row.bundle, place.frame, place.offset)
            assert headers.keys() >= {"WARC-Type", "WARC-Date", "Content-Length"} and headers["WARC-Date"] == "2024-06-01T00:30:00Z"
            assert headers["WARC-Record-ID"] == f"<urn:page:{'' if place.page_id is None else place.page_id}>"
    assert read_archive(archive_pages(pages.limit(0))).count() == 0


def test_neighbours_recall_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 16))
    vectors[100:1100] = vectors[100]  # a third are copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, None), (5050, [0.0] * 16, None), (5100, [float("nan")] * 16, None), (5150, [None] * 16, None)]
    rows += [(None, vectors[0].tolist(), None), (5200, [1.0], None), (5250, [], None), rows[50]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    got = {}
    for r in nearest_neighbours(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    assert set(got) == set(range(0, 3000, 50))
    for query, answers in got.items():
        scores = unit @ unit[query]
        order = sorted((-round(s, 12), i) for i, s in enumerate(scores) if i != query)[:5]
        found += len({i for _, i in order} & {i for i, _ in answers})
        assert all(abs(scores[i] - score) < 1e-12 for i, score in answers) and len(answers) == 5
    assert found >= 0.9 * 5 * len(got)
    assert nearest_neighbours(table.limit(0), "vec_id % 50 = 0").count() == 0


# The chat turns below are made up to imitate the template's marks.
def test_chat_examples(spark):
    odd = ["<|end|>", "\\", "<\\|role|>", "|><|text|>\\\\<|", None, "", "<"]
    turns = [(c, t, ["user", "assistant", "system", None][(c + t) % 4], odd[(c * 3 + t) % 7], "x") for c in range(9) for t in range(c)]
    turns += [turns[-1], (None, None, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, target string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    examples = {}
    for r in expand_examples(format_conversations(table)).where("context_chars IS NOT NULL").orderBy("context_chars").collect():
        examples.setdefault(r.conv_id, []).append((r.formatted[: r.context_chars], r.target))
    escaped = lambda text: text.replace("\\", "\\\\").replace("<|", "<\\|")
    for conv in {c for c, *_ in turns}:
        said = [(role or "", text or "") for c, _, role, text, _ in turns if c == conv]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        loss = "".join(text for role, text in said if role == "assistant")
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in said))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), digest(loss))
        context, expected = "", []
        for role, text in said:
            context += f"<|role|>{escaped(role)}<|text|>"
            if role == "assistant":
                expected.append((context, escaped(text)))
            context += f"{escaped(text)}<|end|>"
        assert examples.get(conv, []) == expected
    assert conversation_digests(table.limit(0)).count() == 0


# The pages below are made up.
def test_main_text_of_unseen_pages(spark):
    trees = train_extractor()
    pages = list(training_pages(200, seed=77))
    expected = ["\n".join(text for _, text in parse(page)[1] if text[0] == "x") for page in pages]
    right = sum(got == want for got, want in zip(main_texts(trees, pages), expected))
    assert right >= 0.97 * len(pages)
    article = "<p>One &amp; two,\n three&eacute; <b>four</b>. " + "Words follow words, as they do. " * 9
    page = (
        "<html><head><title>No</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
        f"<article><h1>Title</h1>{article}<p>Last<br>line, which is a sentence of some length.</article>"
        "<div class='comments'><p>I disagree.</p></div><footer>&copy; us</footer>"
    )
    rows = spark.createDataFrame([(1, page), (2, ""), (3, None), (4, "<<p <!-- open"), (5, "<div>" * 3000 + "deep")], "id int, html string")
    got = [r.text for r in rows.select("id", main_text_column(spark, "html").alias("text")).orderBy("id").collect()]
    body = "One & two, three\u00e9 four. " + " ".join(["Words follow words, as they do."] * 9)
    assert got[0] == f"Title\n{body}\nLast line, which is a sentence of some length."
    assert got[1:3] == ["", ""] and None not in got


#: A page written for the test: an article between a menu and a footer.
ARTICLE = [
    "How the harbour was rebuilt",
    "The old harbour wall had stood for two hundred years, and nobody in the town could remember a winter without repairs.",
    "In the spring the council decided to replace it. Stone was brought in by boat, block by block, from the other shore.",
    "Work went on for three summers. Each autumn the crew covered the open end with planks, and each spring they were gone.",
    "The new wall is lower than the old one, but it reaches further out, so that the boats lie in calm water all year.",
]
PAGE = """<html><head><title>Harbour</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<article><h1>{}</h1>%s<p>{}</p><p>{}</p>%s<p>{}</p><p>{}</p></article>
<footer><p><a href="/c">Contact</a> | <a href="/i">Imprint</a></p></footer></body></html>""".format(*ARTICLE)


@pytest.mark.parametrize(
    "inserted",
    [
        "",
        '<svg class="i"/>',
        '<svg class="i"><text>icon</text></svg>',
        '<svg-icon name="x"></svg-icon>',
        "<button-bar></button-bar>",
        "<select-menu></select-menu>",
        "<template-x></template-x>",
        '<button type="button">Menu',
        "<select><option>One<option>Two",
        "<button><span>Share</span></button>",
        "<select name=s><option>One</option></select>",
        "<template><p>Not shown</p></template>",
    ],
)
def test_article_survives_any_element_beside_its_blocks(spark, inserted):
    pages = spark.createDataFrame([(PAGE % (inserted, ""),), (PAGE % ("", inserted),), (PAGE % (inserted, inserted),)], "html string")
    texts = pages.select(main_text_column(spark, "html").alias("text")).collect()
    assert [row.text for row in texts] == ["\n".join(ARTICLE)] * 3


def test_main_text_of_an_empty_table(spark):
    assert spark.createDataFrame([], "html string").select(main_text_column(spark, "html")).count() == 0
