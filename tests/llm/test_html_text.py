import random
import re
import time

from tabprep.llm.html_text import extract_text, page_text


def test_layout():
    page = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><h1>A &amp; B</h1>
    <p>one <b>two</b>
    three<p>four<br>five<ul><li>x<li>y<ol><li>deep</ol></ul><!-- <p>gone --><div style="color:red; display: none">no</div>
    <table><tr><th>Name<th>N<tr><td>long name<td>1</table><pre>  a
     b</pre><script>var t="</p>";</script>end"""
    assert page_text(page) == ("A & B\n\none two three\n\nfour\nfive\n\n- x\n- y\n\n  1. deep\n\nName       N\nlong name  1\n\n"
                               "  a\n     b\n\nend")


def test_broken_and_empty_pages():
    assert page_text(None) == page_text("") == page_text("<p> <br>") == ""
    assert page_text("a < b <i>c</b> d") == "a < b c d"
    assert page_text("<div>" * 5000 + "deep <b>text" + "</div>" * 10) == "deep text"
    assert page_text("<p hidden>x</p><p>y") == "y"


def test_body_begins_without_its_tag():
    assert page_text("<head><title>T</title><p>Text") == "Text"
    assert page_text("<html><head>\n<meta charset=utf-8><title>T</title>\nbare <b>text</b>") == "bare text"
    assert page_text("<head><style>p{}</style><div>early</div><title>T</title></head><body>late") == "early\nlate"


def test_only_hiding_attributes_hide():
    for shown in ('class="nav hidden md:block"', 'title="The hidden cost"', 'aria-hidden="true"', "data-hidden", "data-style='display:none'",
                  'title="a style=\'display:none\'"'):
        assert page_text(f"<p {shown}>x</p>") == "x", shown
    for gone in ("hidden", "HIDDEN=''", 'id=a hidden', "style=display:none", 'style="color:red; Display : none !important"',
                 "style='visibility:hidden'"):
        assert page_text(f"<p {gone}>x</p>y") == "y", gone


def test_formulas_are_shown_once():
    formula = '<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation encoding="application/x-tex">x=1</annotation></semantics></math>'
    assert page_text(f"<p>If {formula} then") == "If x=1 then"
    katex = f'<span class="katex"><span class="katex-mathml">{formula}</span><span class="katex-html" aria-hidden="true">x=1</span></span>'
    assert page_text(f"<p>If {katex} then") == "If x=1 then"


def test_every_visible_word_stays():
    rng = random.Random(8)
    tags = ["p", "div", "ul", "li", "table", "tr", "td", "b", "span", "h2", "ol", "dl", "dd", "/p", "/div", "/ul", "/li",
            "/table", "/tr", "/td", "/b", "/span", "/h2", "br", "tbody", "/tbody", "pre", "/pre"]
    for _ in range(400):
        parts = [rng.choice([f"<{rng.choice(tags)}>", f" w{i} "]) for i in range(60)]
        want = sorted(re.findall(r"w\d+", "".join(p for p in parts if p[0] == " ")))
        assert sorted(re.findall(r"w\d+", page_text("".join(parts)))) == want, "".join(parts)


def test_pictures_forms_and_inherited_visibility():
    assert page_text("<p>a<svg><title>no</title><defs><text>no</text></defs><text>Q1</text><text>Q2</text></svg>") == "a\nQ1\nQ2"
    assert page_text("Size <select><option>S<option selected>M<option>L</select> left") == "Size M left"
    assert page_text("<select><optgroup><option>S</option><option>M</option></optgroup></select>") == "S"
    assert page_text("<select multiple><option>S<option>M</select>") == "S M"
    assert page_text("<textarea>a &amp; b <i></textarea>") == "a & b <i>"
    assert page_text("<div style='visibility:hidden'>no<p style='visibility: visible'>yes <b>too</b></p>no</div>") == "yes too"


def test_quotes_in_tags():
    assert page_text("<p title='a > b' class=\"x>y\">t</p>") == "t"
    assert page_text("<p title=it's>one</p><p>it's") == "one\n\nit's"
    assert page_text("<a href=\"x>one</a><b>two</b>") == "onetwo"


def test_cells_that_are_too_long_to_align():
    long = "word " * 20 + "end"
    page = f"<table><tr><td>a<td>{long}<td>b<tr><td>abc<td>d<td>{long}<tr><td>x<br>y<td>z</table>"
    assert page_text(page) == f"a\n{long}\nb\nabc  d  {long}\nx\ny\nz"


def test_time_and_result_stay_in_proportion():
    # Markup made up to be as slow or as wide as possible.
    pages = ["<a " * 300_000, "<a =\">\" " * 100_000, "<ul>" * 200_000, "<b>" * 200_000 + "</i>" * 200_000, "x<b>" * 200_000,
             "<p><button>" + "<ul>" * 100_000, "<ul><li>x" * 100_000, "<!--" * 200_000, "< " * 300_000,
             "<table>" + "<tr><td>a<td>b" * 5_000 + f"<tr><td>{'w' * 20_000}<td>b</table>",
             "<table><tr>" + f"<td>{'w' * 40}" * 500 + "<tr>" + "<td>" * 500 + "x<br>" * 5_000 + "</table>"]
    for page in pages:
        start = time.process_time()
        text = page_text(page)
        assert time.process_time() - start < 10 and len(text) < 12 * len(page), page[:20]


def test_table(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, None, "x"), (None, "b", None)], "page_id long, html string, text string")
    assert sorted((str(r.page_id), r.text) for r in extract_text(pages).collect()) == [("1", ""), ("1", "a"), ("None", "b")]
    assert extract_text(pages.limit(0)).count() == 0
