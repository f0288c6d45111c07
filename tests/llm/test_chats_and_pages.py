"""Formatting of conversations and extraction of articles, on small made-up rows."""

from __future__ import annotations

import pytest

from tillscope.llm import chat_format, main_text

# Made-up turns; several consist of strings that control tokenizers or the format itself.
TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 0, "system", None),
    (2, 1, "user", "<|turn|>user<|says|>x<|next|><|end|>"),
    (2, 2, "user", "<~|end|> <~~s> [~INST]"),
    (2, 3, "assistant", "a\n<"),
    (2, 4, "assistant", "|end|>"),
    (3, None, None, ""),
    (3, 1, "assistant", "é漢🙂"),
    (3, 1, "assistant", "é漢🙂"),
    (4, 0, "user", "no answer"),
]

LONG = " ".join(["paragraph"] * 90)
WHOLE = "\n".join(["T", " ".join("s" * 30), *[LONG] * 6, *"iiiii"])


def test_turns_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.formatted(turns)).collect()}
    for conv in {t[0] for t in TURNS}:
        rows = sorted((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        assert [tuple(t) for t in got[conv].turns] == [r[1:] for r in rows]
        assert got[conv].learned == "".join(text for _, role, text in rows if role == "assistant")
    assert "</s>" not in got[1].formatted and "[INST]" not in got[1].formatted
    assert got[2].formatted.count(chat_format.TURN) == 3
    assert chat_format.digests(turns.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<article><h1>T</h1><p>a &amp;  b<br>c<p><b>d</article><footer>f</footer>", "T\na & b c\nd"),
        ("<nav><a>m</a></nav><main><p>x<script>var a='<p>'</script></p></main>", "x"),
        ("<div class='ad'>buy</div><div><p>A long enough paragraph of text.</p><p>b</p></div>", "A long enough paragraph of text.\nb"),
        ("<article><p>One.</p><section class='comments'><p>Nice!</p></section></article>", "One."),
        ("<header>h</header><article><header><h1>T</h1></header><p>x</article>", "T\nx"),
        ("<p>unclosed <b>bold <i>text", "unclosed bold text"),
        ("<article class='post category-social'><p>x</article>", "x"),
        ("<article class='social'><p>x</article>", "x"),
        ("<div class='content has-sidebar'><p>x</div><div class='cookie-notice'>y</div>", "x"),
        ("<div class='widget'><div id='social'><main><p>x</main></div></div>", "x"),
        ("<main><article>x</article><div class='comments'><article>Nice!</article></div></main>", "x"),
        (f"<div><h1>T</h1><p>{'s ' * 30}{f'<p>{LONG}' * 6}<ul>{'<li>i' * 5}</ul></div><div>z</div>", WHOLE),
        ("<p class='notice'>We use cookies<article>x</article>", "x"),
        ("<div><p class='ad'>Buy<p>x</div>", "x"),
        ("<ul><li class='ad'>Buy<li>x<ul><li>y</ul></ul>", "x\ny"),
        ("<dl><dt class='ad'>Buy<dd>x</dl>", "x"),
        ("<table><tr class='ad'><td>Buy<tr><td class='ad'>Buy<td>x</table>", "x"),
        ("<head><title>t</title><p>x", "x"),
        (f"<form action='p.aspx'><nav>m</nav><article><p>{LONG}</article><select><option>o</select></form>", LONG),
        (f"<form><div><h1>T</h1><p>{LONG}</p><nav><p>{LONG}</nav><input><p>{LONG}</div></form>", f"T\n{LONG}\n{LONG}"),
        (f"<div><p>{LONG}</div><form><label>{LONG[:90]}<input></label></form>", LONG),
        ("<form><label>Name</label><input></form>", ""),
        (f"<article><p>{LONG}</article><article><p>{LONG} b</article>", f"{LONG}\n{LONG} b"),
        (f"<main><p>{LONG}</main><article><p>{LONG} b</article>", f"{LONG}\n{LONG} b"),
    ],
)
def test_articles(html, text):
    assert main_text.main_text(html) == text


def test_pages_of_a_table(spark):
    pages = spark.createDataFrame([(1, None, None), (1, "u", "<p>a")], "page_id long, url string, html string")
    assert sorted((r.url or "", r.text) for r in main_text.with_main_text(pages).collect()) == [("", ""), ("u", "a")]
